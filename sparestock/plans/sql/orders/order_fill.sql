-- Each order against the fill threshold.
SELECT order_id, sum(coalesce(ordered, 0))::BIGINT AS ordered_units,
    sum(coalesce(received, 0))::BIGINT AS received_units,
    received_units / nullif(ordered_units, 0) AS fill_rate,
    100 * received_units >= 95 * ordered_units AS filled
FROM po_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
