-- The items of all usable details, telling each voucher's first and last detail.
-- uses: response_items
SELECT account, voucher_id, position, detail_type, detail_origin, stripped(code) AS sku,
    try_cast(regexp_extract(item ->> 'Cantidad', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$')
        AS DOUBLE) AS quantity,
    item ->> 'Nombre' AS product_name,
    response_id = min(response_id) OVER (PARTITION BY account, voucher_id) AS is_first,
    response_id = max(response_id) OVER (PARTITION BY account, voucher_id) AS is_last
FROM (
    SELECT *, try_cast(request_id AS BIGINT) AS voucher_id, item ->> 'Codigo' AS code
    FROM response_items
    WHERE feed = 'voucher_detail')
