-- What remains of each order after the delete commands.
SELECT order_id, coalesce(headers, 0) AS header_rows, coalesce(lines, 0) AS line_rows,
    coalesce(units, 0)::BIGINT AS ordered_units
FROM (SELECT order_id, count(*) AS headers FROM purchase_orders GROUP BY 1)
FULL JOIN (SELECT order_id, count(*) AS lines, sum(ordered) AS units FROM po_lines GROUP BY 1)
    USING (order_id)
WHERE order_id IS NOT NULL AND order_id NOT IN (
    SELECT order_id FROM order_commands WHERE action = 'delete' AND order_id IS NOT NULL)
