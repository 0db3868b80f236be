-- Monthly sales at the purchase cost in force on each day.
-- uses: firm_sales, order_headers
WITH costs AS (
    SELECT text_key(l.sku) AS sku, order_date, arg_max(net_cost, line_id) AS unit_cost
    FROM po_lines l
    JOIN order_headers USING (order_id)
    WHERE net_cost > 0 AND order_date IS NOT NULL
    GROUP BY 1, 2)
SELECT s.sku, date_trunc('month', sale_date)::DATE AS month, sum(quantity) AS units,
    sum(if(unit_cost IS NULL, quantity, 0)) AS uncosted_units,
    sum(quantity * coalesce(unit_cost, 0)) AS cost_value
FROM firm_sales s
ASOF LEFT JOIN costs c ON c.sku = s.sku AND s.sale_date >= c.order_date
GROUP BY 1, 2
