-- Each selling product's balance, worked out for every one of the next 181 days.
-- uses: purchase_plan, open_order_lines, order_headers
WITH deliveries AS (
    SELECT sku AS sku_key, eta, sum(ordered - received) AS units
    FROM open_order_lines
    JOIN order_headers USING (order_id)
    WHERE ordered > received AND eta >= DATE '2026-07-15'
    GROUP BY ALL),
balances AS (
    SELECT sku, p.sku_key, DATE '2026-07-15' + t::INT AS day,
        round(stock + sum(coalesce(units, 0)) OVER (PARTITION BY sku ORDER BY t) - rate * t, 6)
            AS balance
    FROM (
        SELECT sku, text_key(sku) AS sku_key, stock, projected_daily_demand AS rate,
            unnest(range(181)) AS t
        FROM purchase_plan
        WHERE round(projected_daily_demand, 6) > 0) p
    LEFT JOIN deliveries d ON d.sku_key = p.sku_key AND d.eta - DATE '2026-07-15' = t)
SELECT * EXCLUDE (sku_key),
    (SELECT min(eta) FROM deliveries d WHERE d.sku_key = s.sku_key AND eta > stockout_date)
        AS next_delivery
FROM (
    SELECT sku, sku_key, min(day) AS stockout_date, count(*)::INT AS short_days,
        ceil(-min(balance))::BIGINT AS worst_shortfall
    FROM balances
    WHERE balance < 0
    GROUP BY sku, sku_key) s
