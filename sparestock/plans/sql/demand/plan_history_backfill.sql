-- The purchase plan of every snapshot date, from the sales up to that date.
-- uses: snapshot_calendar, keyed_sales, daily_stock, planned_products
WITH seen AS (
    SELECT snapshot_date AS day, sku AS sku_key, sale_date, quantity
    FROM snapshot_calendar
    JOIN keyed_sales ON sale_date BETWEEN snapshot_date - INTERVAL 24 MONTHS AND snapshot_date),
direct AS (
    SELECT day, sku_key, sum(quantity) AS alone FROM seen WHERE sale_date >= day - 90 GROUP BY ALL),
bundled AS (
    SELECT day, text_key(component_sku) AS sku_key, sum(alone * units_per_bundle) AS inside
    FROM direct d JOIN bundles ON text_key(bundle_sku) = d.sku_key
    GROUP BY 1, 2),
indexes AS (
    SELECT day, sku_key, m,
        avg(units) FILTER (y >= year(day) - 1) OVER (PARTITION BY day, sku_key) AS baseline, units
    FROM (
        SELECT day, sku_key, year(sale_date) AS y, month(sale_date) AS m, sum(quantity) AS units
        FROM seen
        GROUP BY ALL)
    QUALIFY baseline > 0 AND y = max(y) OVER (PARTITION BY day, sku_key, m)),
planned AS (SELECT snapshot_date AS day, p.* FROM snapshot_calendar, planned_products p),
horizons AS (
    SELECT day, sku_key, avg(coalesce(units / baseline, 1)) AS coef
    FROM (
        SELECT *, (date_trunc('month', day) + to_months(k::INT))::DATE AS first_day,
            month(first_day) AS m
        FROM (SELECT *, unnest(range(12)) AS k FROM planned))
    LEFT JOIN indexes USING (day, sku_key, m)
    WHERE first_day - day <= lead_days + safety_days
    GROUP BY ALL),
figures AS (
    SELECT day, sku, lead_days AS l, safety_days AS b, coalesce(available, 0) AS s,
        coalesce((alone + coalesce(inside, 0)) / 90, 0) * coalesce(coef, 1) AS p
    FROM planned
    LEFT JOIN direct USING (day, sku_key)
    LEFT JOIN bundled USING (day, sku_key)
    LEFT JOIN horizons USING (day, sku_key)
    LEFT JOIN (SELECT snapshot_date AS day, sku AS sku_key, available FROM daily_stock)
        USING (day, sku_key))
SELECT day AS plan_date, sku, s AS stock, p AS projected_daily_demand,
    CASE
        WHEN l IS NULL THEN 0
        WHEN b IS NOT NULL THEN greatest(0, round(round(p * (l + b) - s, 6)))
    END::BIGINT AS units_to_order,
    CASE
        WHEN l IS NULL THEN 'FALTAN DATOS'
        WHEN round(p, 6) < 0 OR (round(p, 6) = 0 AND round(s, 6) < 0) THEN 'REVISAR'
        WHEN round(p, 6) = 0 THEN if(round(s, 6) = 0, 'AGOTADO SIN VENTAS', 'SIN MOVIMIENTO')
        WHEN round(s, 6) <= round(p * l, 6) THEN 'CRITICO'
        WHEN round(s, 6) <= round(p * (l + b), 6) THEN 'REORDEN'
        ELSE 'OK'
    END AS status,
    lag(status) OVER (PARTITION BY sku ORDER BY day) AS previous_status
FROM figures
