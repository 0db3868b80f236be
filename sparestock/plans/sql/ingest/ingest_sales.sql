-- The lines of new sales vouchers.
-- uses: new_voucher_items
SELECT voucher_date AS sale_date, account, voucher_id,
    coalesce(voucher_number, '') AS voucher_number,
    coalesce(nullif(detail_type, ''), i.voucher_type) AS voucher_type,
    upper(coalesce(nullif(detail_type, ''), i.voucher_type)) = 'COT' AS is_quote,
    coalesce(nullif(detail_origin, ''), origin, '') AS origin, sku,
    coalesce(product_name, '') AS product_name, quantity
FROM new_voucher_items i
WHERE kind = 'sale' AND sku != '' AND quantity > 0
QUALIFY row_number() OVER (PARTITION BY account, voucher_id, sku ORDER BY position) = 1
