-- Every order with the totals of its lines.
-- uses: order_headers
SELECT
    row_number() OVER (ORDER BY supplier NULLS FIRST, order_date DESC NULLS LAST, order_id)
        AS position,
    order_id, supplier, order_date, eta, state, total_units, count(sku) AS skus,
    sum(ordered)::BIGINT AS ordered_units, sum(received)::BIGINT AS received_units
FROM order_headers
LEFT JOIN po_lines USING (order_id)
GROUP BY order_id, supplier, order_date, eta, state, total_units
