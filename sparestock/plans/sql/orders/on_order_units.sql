-- Units per SKU that open orders still owe.
-- uses: order_headers
SELECT text_key(l.sku) AS sku, sum(ordered - received)::BIGINT AS on_order
FROM po_lines l
JOIN order_headers USING (order_id)
WHERE is_open AND l.sku IS NOT NULL
GROUP BY 1
