-- One survivor of each line, with the number of its copies.
SELECT account, voucher_id, sku, sale_date, quantity,
    if(voucher_id IS NULL OR sku IS NULL, 1, count(*) OVER line) AS copies
FROM raw_sales
WINDOW line AS (PARTITION BY account, voucher_id, sku)
QUALIFY voucher_id IS NULL OR sku IS NULL
    OR row_number() OVER (line ORDER BY quantity DESC NULLS LAST, sale_date DESC NULLS LAST) = 1
