-- Arrivals spent on each SKU's lines, oldest first.
-- uses: receipt_signals, open_order_lines, order_fill
WITH spent AS (
    SELECT s.*, l.ordered, l.received, greatest(l.ordered - l.received, 0) AS lacking,
        sum(lacking) OVER (PARTITION BY s.sku ORDER BY s.queue_position) AS lacking_so_far
    FROM receipt_signals s
    JOIN open_order_lines l USING (line_id)),
credited AS (
    SELECT *, (least(floor(arrived), lacking_so_far)
        - least(floor(arrived), lacking_so_far - lacking))::BIGINT AS credit
    FROM spent
    WHERE credit > 0)
SELECT line_id, order_id, sku, arrived, ordered, received AS received_before,
    received + credit AS received_after,
    if(ordered_units != 0 AND 100 * (received_units + sum(credit) OVER (PARTITION BY order_id))
        >= 95 * ordered_units, 'Recibido', 'En camino') AS final_state
FROM credited
JOIN order_fill USING (order_id)
