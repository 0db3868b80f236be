-- Component units inside the bundles sold in the last 90 days, sale by sale.
-- uses: keyed_sales
SELECT text_key(b.component_sku) AS sku, sum(s.quantity * b.units_per_bundle) AS units_90d_bundles
FROM keyed_sales s
JOIN bundles b ON text_key(b.bundle_sku) = s.sku
WHERE s.sale_date >= DATE '2026-07-15' - 90 AND b.component_sku IS NOT NULL
GROUP BY 1
