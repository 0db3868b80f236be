-- Repeated keys and dangling links.
WITH skus AS (SELECT text_key(sku) AS subject FROM products),
suppliers AS (SELECT string_split(supplier_id, '.')[1] AS subject FROM supplier_terms),
headers AS (SELECT order_id AS subject FROM purchase_orders),
lines AS (SELECT order_id AS subject FROM po_lines)
SELECT rule, subject, count(*) AS row_count
FROM (
    SELECT 'repeated_sku' AS rule, subject FROM skus
    UNION ALL SELECT 'repeated_supplier', subject FROM suppliers
    UNION ALL SELECT 'repeated_order', subject FROM headers
    UNION ALL SELECT 'unknown_supplier', subject
    FROM (SELECT string_split(supplier_id, '.')[1] AS subject FROM products)
    ANTI JOIN suppliers USING (subject)
    UNION ALL SELECT 'unknown_component', subject
    FROM (SELECT text_key(component_sku) AS subject FROM bundles) ANTI JOIN skus USING (subject)
    UNION ALL SELECT 'unknown_stock_sku', subject
    FROM (SELECT text_key(sku) AS subject FROM stock_snapshots) ANTI JOIN skus USING (subject)
    UNION ALL SELECT 'order_without_lines', subject FROM headers ANTI JOIN lines USING (subject)
    UNION ALL SELECT 'lines_without_order', subject FROM lines ANTI JOIN headers USING (subject))
WHERE subject IS NOT NULL
GROUP BY rule, subject
HAVING row_count > 1 OR rule NOT LIKE 'repeated%'
