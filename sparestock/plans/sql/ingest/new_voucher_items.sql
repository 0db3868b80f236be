-- The items of the sales and credit notes that their history does not hold yet.
-- uses: voucher_headers, detail_items
SELECT *
FROM voucher_headers
JOIN detail_items USING (account, voucher_id)
ANTI JOIN (
    SELECT 'sale' AS kind, account, voucher_id FROM raw_sales
    UNION SELECT 'return', account, voucher_id FROM raw_returns) USING (kind, account, voucher_id)
WHERE is_first
