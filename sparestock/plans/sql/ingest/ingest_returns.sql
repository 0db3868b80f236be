-- The lines of new credit notes.
-- uses: new_voucher_items
SELECT voucher_date AS return_date, account, voucher_id, text_key(voucher_type) AS voucher_type,
    sku, abs(quantity) AS quantity
FROM new_voucher_items
WHERE kind = 'return' AND sku != '' AND quantity != 0
