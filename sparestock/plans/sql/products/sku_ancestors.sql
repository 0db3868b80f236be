-- Each SKU with itself and every code above it, walked parent by parent.
-- uses: current_products
WITH RECURSIVE parents AS (
    SELECT c.sku_key AS sku, p.sku_key AS parent
    FROM current_products c
    LEFT JOIN current_products p ON p.sku_key = nullif(text_key(c.ancestor_sku), '')),
walk(sku, ancestor, parent, passed) AS (
    SELECT sku, sku, parent, [sku] FROM parents
    UNION ALL
    SELECT w.sku, p.sku, p.parent, list_append(w.passed, p.sku)
    FROM walk w
    JOIN parents p ON p.sku = w.parent
    WHERE NOT list_contains(w.passed, p.sku))
SELECT sku, ancestor, parent IS NULL AS is_root, (len(passed) - 1)::INT AS depth FROM walk
