-- All lines after the receive commands.
-- uses: order_headers
WITH counted AS (
    SELECT order_id, text_key(sku) AS sku_key, sum(quantity) AS units
    FROM (SELECT DISTINCT * FROM order_commands)
    WHERE action = 'receive' AND quantity >= 0
    GROUP BY ALL),
booked AS (
    SELECT l.line_id, l.order_id, l.sku, l.ordered, h.state, c.units IS NOT NULL AS is_hit,
        if(is_hit, coalesce(l.received, 0) + c.units, l.received)::BIGINT AS received
    FROM po_lines l
    LEFT JOIN order_headers h ON h.order_id = l.order_id
    LEFT JOIN counted c
        ON c.order_id = if(h.is_open, l.order_id, NULL) AND c.sku_key = text_key(l.sku))
SELECT line_id, order_id, sku, ordered, received,
    CASE
        WHEN NOT bool_or(is_hit) OVER o THEN state
        WHEN 100 * sum(coalesce(received, 0)) OVER o >= 95 * sum(coalesce(ordered, 0)) OVER o
            THEN 'Recibido'
        ELSE 'Recibido parcial'
    END AS state
FROM booked
WINDOW o AS (PARTITION BY order_id)
