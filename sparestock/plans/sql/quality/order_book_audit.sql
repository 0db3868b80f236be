-- The rules that each order breaks.
-- uses: order_headers, order_fill
WITH judged AS (
    SELECT order_id, state, total_units, ordered_units, received_units,
        state IS NULL OR state NOT IN ('En camino', 'Recibido parcial', 'Recibido')
            AS unknown_state,
        total_units != ordered_units AS total_mismatch,
        eta < order_date AS due_before_placed,
        received_units > ordered_units AS over_received,
        state = 'Recibido' AND NOT filled AS closed_but_short,
        state IN ('En camino', 'Recibido parcial') AND filled AND ordered_units != 0
            AS filled_but_open
    FROM order_headers
    LEFT JOIN order_fill USING (order_id))
SELECT order_id, rule, state, total_units, ordered_units, received_units
FROM judged
UNPIVOT (broken FOR rule IN (unknown_state, total_mismatch, due_before_placed, over_received,
    closed_but_short, filled_but_open))
WHERE broken
