-- Planned products with their stock and recent demand.
-- uses: planned_products, recent_demand, current_snapshot
SELECT p.supplier, p.sku, p.product_name, p.category, coalesce(s.stock, 0) AS stock,
    coalesce(d.daily_demand, 0) AS daily_demand,
    coalesce(d.units_90d_direct, 0) AS units_90d_direct,
    coalesce(d.units_90d_bundles, 0) AS units_90d_bundles,
    coalesce(d.units_90d, 0) AS units_90d,
    d.last_sale, p.lead_days, p.safety_days, s.warehouse_detail, p.cost
FROM planned_products p
LEFT JOIN recent_demand d ON d.sku = p.sku_key
LEFT JOIN (
    SELECT sku_key, sum(available) AS stock,
        string_agg(warehouse || ':' || round(available)::BIGINT, ' | '
            ORDER BY account, warehouse_id, sku) AS warehouse_detail
    FROM current_snapshot
    GROUP BY sku_key) s ON s.sku_key = p.sku_key
