-- Each SKU's queue of open lines.
-- uses: order_headers
SELECT line_id, order_id, supplier, order_date, text_key(l.sku) AS sku,
    coalesce(ordered, 0) AS ordered, coalesce(received, 0) AS received,
    row_number() OVER (PARTITION BY text_key(l.sku)
        ORDER BY order_date NULLS FIRST, order_id, line_id) AS queue_position
FROM po_lines l
JOIN order_headers USING (order_id)
WHERE is_open AND l.sku IS NOT NULL
