-- All lines after the day's credits.
-- uses: reconcile_receipts, order_headers
SELECT l.line_id, l.order_id, l.sku, l.ordered,
    if(o.final_state = 'Recibido', l.ordered, coalesce(r.received_after, l.received)) AS received,
    coalesce(o.final_state, h.state) AS state
FROM po_lines l
LEFT JOIN order_headers h ON h.order_id = l.order_id
LEFT JOIN reconcile_receipts r ON r.line_id = l.line_id
LEFT JOIN (SELECT DISTINCT order_id, final_state FROM reconcile_receipts) o
    ON o.order_id = l.order_id
