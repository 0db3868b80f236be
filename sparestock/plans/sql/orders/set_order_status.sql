-- All lines after the state commands.
-- uses: order_headers
SELECT line_id, l.order_id, sku, ordered,
    if(list_contains(states, 'Recibido'), ordered, received) AS received,
    coalesce(states[-1], h.state) AS state
FROM po_lines l
LEFT JOIN order_headers h ON h.order_id = l.order_id
LEFT JOIN (
    SELECT order_id, list(new_state ORDER BY command_id) AS states
    FROM order_commands
    WHERE action = 'set_state' AND new_state IN ('Recibido', 'En camino')
    GROUP BY order_id) c ON c.order_id = h.order_id
