-- The open lines that probably arrived.
-- uses: open_order_lines, delivering_suppliers, net_stock_increases
SELECT line_id, order_id, sku, queue_position,
    coalesce(net_increase, first(ordered) OVER (PARTITION BY sku ORDER BY queue_position))
        AS arrived,
    CASE WHEN NOT any_rise THEN 'invoice' WHEN any_invoice THEN 'both' ELSE 'stock' END AS signal
FROM (
    SELECT *, EXISTS (FROM delivering_suppliers) AS any_invoice,
        EXISTS (FROM net_stock_increases) AS any_rise
    FROM open_order_lines) l
LEFT JOIN net_stock_increases USING (sku)
WHERE (any_invoice OR any_rise)
    AND (NOT any_invoice OR text_key(l.supplier) IN (SELECT supplier FROM delivering_suppliers))
    AND (NOT any_rise OR net_increase IS NOT NULL)
