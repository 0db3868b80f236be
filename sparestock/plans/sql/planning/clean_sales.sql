-- Sales lines with a date, a SKU and a positive quantity.
SELECT * FROM raw_sales WHERE sale_date IS NOT NULL AND sku IS NOT NULL AND quantity > 0
