-- Reorder point, suggestion and light per stocked SKU.
-- uses: stock_by_sku, sales_by_sku, reorder_terms
SELECT sku, s AS stock, d AS daily_demand, coalesce(total_units, 0) AS total_units,
    coalesce(sale_days, 0) AS sale_days,
    if(d = 0, 999, round(round(s / d, 6)))::BIGINT AS days_of_cover,
    l AS lead_days, b AS safety_days, round(round(d * (l + b), 6))::BIGINT AS reorder_point,
    greatest(0, round(round(d * (l + b + 30) - s, 6)))::BIGINT AS suggested_units,
    CASE
        WHEN d = 0 THEN 'SIN_MOVIMIENTO'
        WHEN round(s, 6) <= round(d * l, 6) THEN 'ROJO'
        WHEN round(s, 6) <= round(d * (l + b), 6) THEN 'AMARILLO'
        ELSE 'VERDE'
    END AS light,
    supplier_id, planning_status, supplier_name, last_sync, last_sale,
    TIMESTAMPTZ '2026-07-15 08:00:00+00' AS computed_at
FROM (
    SELECT *, available AS s, coalesce(daily_demand, 0) AS d, coalesce(lead_days, 30) AS l,
        coalesce(safety_days, 15) AS b
    FROM stock_by_sku
    LEFT JOIN sales_by_sku USING (sku)
    LEFT JOIN reorder_terms USING (sku))
