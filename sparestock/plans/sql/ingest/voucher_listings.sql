-- Every listing of a voucher, classified and numbered from both ends.
-- uses: response_items
SELECT *,
    CASE
        WHEN text_key(voucher_type) LIKE 'NC%' THEN 'return'
        WHEN text_key(state) IN ('ANULADO', 'CANCELADO', 'RECHAZADO') THEN 'void'
        WHEN regexp_matches(text_key(voucher_type), '^(COT$|TK$|FC|ND)') THEN 'sale'
        ELSE 'other'
    END AS kind,
    row_number() OVER (PARTITION BY account, voucher_id ORDER BY response_id, position) AS nth,
    count(*) OVER (PARTITION BY account, voucher_id) AS listings
FROM (
    SELECT account, response_id, position, run_date,
        try_cast(regexp_extract(item ->> 'Id', '^-?\d+$') AS BIGINT) AS voucher_id,
        try_cast(regexp_extract(
            coalesce(nullif(item ->> 'FechaEmision', ''), item ->> 'FechaAlta'),
            '^\d{4}-\d{2}-\d{2}') AS DATE) AS voucher_date,
        item ->> 'TipoFc' AS voucher_type, item ->> 'Estado' AS state,
        item ->> 'Numero' AS voucher_number, item ->> 'Origen' AS origin
    FROM response_items
    WHERE feed = 'voucher_page')
WHERE voucher_id IS NOT NULL
