-- Stock on hand traced to the newest lots.
-- uses: consolidated_stock, order_headers
WITH lots AS (
    SELECT text_key(l.sku) AS sku, received, net_cost, DATE '2026-07-15' - order_date AS age,
        sum(received) OVER (PARTITION BY text_key(l.sku) ORDER BY order_date DESC, line_id DESC)
            AS piled
    FROM po_lines l
    JOIN order_headers USING (order_id)
    WHERE received > 0 AND order_date <= DATE '2026-07-15')
SELECT sku, on_hand, sum(placed) AS traced_units,
    sum(placed * coalesce(net_cost, 0)) AS stock_value,
    sum(placed * age) / nullif(sum(placed), 0) AS mean_age_days
FROM (
    SELECT *, least(on_hand, piled) - least(on_hand, piled - received) AS placed
    FROM consolidated_stock
    LEFT JOIN lots USING (sku)
    WHERE on_hand > 0)
GROUP BY sku, on_hand
