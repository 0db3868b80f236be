-- Detection by the generous rules: every candidate line gets its SKU's whole arrival.
-- uses: compared_stock, open_order_lines, delivering_suppliers, order_fill
WITH risen AS (
    SELECT sku,
        greatest(rows_before, 1) * stock_today - greatest(rows_today, 1) * stock_before AS gross,
        gross - returned AS net
    FROM compared_stock
    WHERE gross > 0 AND net > 0),
candidates AS (
    SELECT line_id, order_id, sku,
        coalesce(net, first(ordered) OVER (PARTITION BY sku ORDER BY queue_position)) AS arrived,
        ordered, received AS received_before
    FROM open_order_lines l
    LEFT JOIN risen USING (sku)
    WHERE (net IS NOT NULL OR NOT EXISTS (FROM risen))
        AND (text_key(l.supplier) IN (SELECT supplier FROM delivering_suppliers)
            OR NOT EXISTS (FROM delivering_suppliers)))
SELECT c.*, trunc(least(received_before + arrived, ordered))::BIGINT AS received_after,
    if(ordered_units != 0 AND 95 * ordered_units <= 100 * (received_units
        + sum(received_after - received_before) OVER (PARTITION BY order_id)),
        'Recibido', 'En camino') AS final_state
FROM candidates c
JOIN order_fill USING (order_id)
