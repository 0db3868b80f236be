-- The sales history after the latest version of each listed voucher.
-- uses: voucher_listings, detail_items
WITH latest AS (SELECT * EXCLUDE (position) FROM voucher_listings WHERE nth = listings),
replacements AS (
    SELECT * FROM latest JOIN detail_items USING (account, voucher_id)
    WHERE kind = 'sale' AND is_last)
SELECT account, voucher_id, sale_date, voucher_type, sku, quantity, 'stored' AS source
FROM raw_sales
ANTI JOIN replacements USING (account, voucher_id)
ANTI JOIN (FROM latest WHERE kind != 'sale') USING (account, voucher_id)
UNION ALL
SELECT account, voucher_id, voucher_date, coalesce(nullif(detail_type, ''), voucher_type), sku,
    quantity, 'feed'
FROM replacements
WHERE sku != '' AND quantity > 0
QUALIFY row_number() OVER (PARTITION BY account, voucher_id, sku ORDER BY position) = 1
