-- Direct and bundled units of the last 90 days.
-- uses: keyed_sales, bundle_demand
SELECT sku, direct AS units_90d_direct, bundled AS units_90d_bundles,
    direct + bundled AS units_90d, (direct + bundled) / 90 AS daily_demand, last_sale
FROM (
    SELECT sku, sum(quantity) AS direct, coalesce(max(units_90d_bundles), 0) AS bundled,
        max(sale_date) AS last_sale
    FROM keyed_sales
    LEFT JOIN bundle_demand USING (sku)
    WHERE sale_date >= DATE '2026-07-15' - 90
    GROUP BY sku)
