-- One line per accepted pick.
-- uses: accepted_picks, create_orders
SELECT command_id, order_id, replace(sku, '''', '') AS sku,
    left(replace(product_name, '''', ''), 80) AS product_name, quantity AS ordered,
    0::BIGINT AS received, net_cost
FROM accepted_picks
JOIN create_orders USING (supplier)
