-- Everything that the stream loads, which is what one batch load would.
-- uses: ingest_sales, ingest_returns
SELECT 'sale' AS kind, sale_date AS voucher_date, account, voucher_id, voucher_type, sku, quantity
FROM ingest_sales
UNION ALL
SELECT 'return', * FROM ingest_returns
