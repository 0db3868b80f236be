-- The positive picks of planned products, each once.
-- uses: planned_products
SELECT DISTINCT c.command_id, c.quantity, p.*
FROM order_commands c
JOIN planned_products p ON p.sku_key = text_key(c.sku)
WHERE c.action = 'pick' AND c.quantity > 0
