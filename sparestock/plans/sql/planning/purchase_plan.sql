-- What to buy, how much and how urgently.
-- uses: planning_base, planned_products, horizon_seasonality, peak_month
WITH projected AS (
    SELECT b.*, n.net_cost, k.peak_units, k.peak_month, coalesce(h.coef, 1) AS c,
        b.daily_demand * c AS p, round(p, 6) AS p6, round(b.stock, 6) AS s6,
        CASE
            WHEN p6 > 0 AND s6 <= round(p * b.lead_days, 6) THEN 1
            WHEN p6 > 0 AND s6 <= round(p * (b.lead_days + b.safety_days), 6) THEN 2
            WHEN p6 > 0 THEN 3
            WHEN p6 = 0 AND s6 = 0 THEN 4
            WHEN p6 = 0 AND s6 > 0 THEN 5
            ELSE 7
        END AS urgency
    FROM planning_base b
    JOIN planned_products n ON n.sku = b.sku
    LEFT JOIN horizon_seasonality h ON h.sku = b.sku
    LEFT JOIN peak_month k ON k.sku = n.sku_key)
SELECT supplier, sku, product_name, category, stock, daily_demand, p AS projected_daily_demand,
    units_90d, units_90d_direct, units_90d_bundles,
    round(c::DECIMAL(30, 6), 2)::DOUBLE AS seasonal_coef, lead_days, safety_days,
    if(p6 = 0, NULL, round(round(stock / p, 6)))::BIGINT AS days_of_cover,
    CASE
        WHEN lead_days IS NULL THEN 0
        WHEN safety_days IS NOT NULL
            THEN greatest(0, round(round(p * (lead_days + safety_days) - stock, 6)))
    END::BIGINT AS units_to_order,
    warehouse_detail, net_cost, coalesce(peak_units, 0) AS peak_units, peak_month,
    row_number() OVER (PARTITION BY supplier ORDER BY round(units_90d, 6) DESC, sku) AS sales_rank,
    ['CRITICO', 'REORDEN', 'OK', 'AGOTADO SIN VENTAS', 'SIN MOVIMIENTO', 'FALTAN DATOS', 'REVISAR']
        [if(lead_days IS NULL, 6, urgency)] AS status,
    if(lead_days IS NULL AND urgency = 7, 6, urgency) AS priority,
    TIMESTAMPTZ '2026-07-15 08:00:00+00' AS computed_at
FROM projected
