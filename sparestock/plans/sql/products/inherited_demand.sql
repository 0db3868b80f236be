-- Monthly units of each successor and of all its ancestors.
-- uses: sku_ancestors, sku_lineage, monthly_sales
SELECT a.sku, sale_year, sale_month, coalesce(sum(units) FILTER (depth = 0), 0) AS own_units,
    coalesce(sum(units) FILTER (depth > 0), 0) AS inherited_units,
    own_units + inherited_units AS total_units
FROM sku_ancestors a
JOIN monthly_sales m ON m.sku = a.ancestor
WHERE a.sku IN (SELECT sku FROM sku_lineage WHERE depth > 0)
GROUP BY 1, 2, 3
