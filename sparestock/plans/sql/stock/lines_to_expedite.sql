-- Outstanding lines that will not arrive before their product runs out.
-- uses: projected_stockouts, open_order_lines, order_headers
SELECT l.line_id, l.order_id, l.supplier, s.sku, l.ordered - l.received AS outstanding, h.eta,
    s.stockout_date, s.worst_shortfall,
    CASE
        WHEN h.eta IS NULL THEN 'undated'
        WHEN h.eta < DATE '2026-07-15' THEN 'overdue'
        ELSE 'too_late'
    END AS reason
FROM open_order_lines l
JOIN order_headers h USING (order_id)
JOIN projected_stockouts s ON text_key(s.sku) = l.sku
WHERE l.ordered > l.received
    AND (h.eta IS NULL OR h.eta NOT BETWEEN DATE '2026-07-15' AND s.stockout_date)
