-- Stock beyond 180 days of projected demand.
-- uses: purchase_plan, firm_sales
SELECT p.sku, supplier, stock, stock - 180 * greatest(projected_daily_demand, 0) AS excess_units,
    excess_units * net_cost AS excess_value,
    if(round(projected_daily_demand, 6) > 0, 'slow', 'dead') AS kind,
    (DATE '2026-07-15' - last_sold)::INT AS idle_days
FROM purchase_plan p
LEFT JOIN (
    SELECT sku, max(sale_date) AS last_sold
    FROM firm_sales
    WHERE sale_date <= DATE '2026-07-15'
    GROUP BY sku) s ON s.sku = text_key(p.sku)
WHERE round(excess_units, 6) > 0
