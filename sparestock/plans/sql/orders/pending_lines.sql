-- The receiving sheets of all open orders.
-- uses: order_headers
SELECT line_id, order_id,
    row_number() OVER (PARTITION BY order_id ORDER BY sku NULLS FIRST, line_id)::INT AS position,
    sku, product_name, ordered, received, ordered - received AS proposed
FROM po_lines
JOIN order_headers USING (order_id)
WHERE is_open
