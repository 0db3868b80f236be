-- Overdue orders, fill rate and outstanding value per supplier.
-- uses: order_headers
SELECT coalesce(text_key(h.supplier), '') AS supplier, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (is_open) AS open_orders,
    count(DISTINCT order_id) FILTER (is_open AND late > 0) AS overdue_orders,
    (max(late) FILTER (is_open AND late > 0))::INT AS max_days_overdue,
    (sum(least(coalesce(received, 0), coalesce(ordered, 0))) FILTER (late > 0))
        / nullif(sum(ordered) FILTER (late > 0), 0) AS fill_rate,
    coalesce(sum(greatest(coalesce(ordered, 0) - coalesce(received, 0), 0) * net_cost)
        FILTER (is_open), 0) AS open_value
FROM (SELECT *, DATE '2026-07-15' - eta AS late FROM order_headers) h
LEFT JOIN po_lines USING (order_id)
GROUP BY 1
