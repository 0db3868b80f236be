-- All sales lines that have a SKU, with its key in place of the spelling.
SELECT * REPLACE (text_key(sku) AS sku) FROM raw_sales WHERE sku IS NOT NULL
