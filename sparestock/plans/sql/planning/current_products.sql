-- The last master row of each SKU.
SELECT *, text_key(sku) AS sku_key
FROM products
WHERE sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku_key ORDER BY row_id DESC) = 1
