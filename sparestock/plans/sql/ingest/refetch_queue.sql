-- The vouchers that are in no history and that no load gives a line.
-- uses: voucher_headers, parsed_responses, ingest_sales, ingest_returns
WITH details AS (
    SELECT account, try_cast(request_id AS BIGINT) AS voucher_id, count(*) AS attempts,
        max(run_at) AS last_attempt, bool_or(readable) AS readable,
        bool_or(coalesce(len(items), 0) > 0) AS has_items
    FROM parsed_responses
    WHERE feed = 'voucher_detail' AND voucher_id IS NOT NULL
    GROUP BY ALL),
present AS (
    SELECT 'sale' AS kind, account, voucher_id FROM raw_sales
    UNION SELECT 'return', account, voucher_id FROM raw_returns
    UNION SELECT 'sale', account, voucher_id FROM ingest_sales
    UNION SELECT 'return', account, voucher_id FROM ingest_returns),
vouchers AS (FROM voucher_headers FULL JOIN details USING (account, voucher_id))
SELECT account, voucher_id, kind, voucher_date, coalesce(attempts, 0) AS attempts, last_attempt,
    CASE
        WHEN kind IS NULL THEN 'unlisted'
        WHEN last_attempt IS NULL THEN 'no_detail'
        WHEN NOT readable THEN 'unreadable'
        WHEN NOT has_items THEN 'no_items'
        ELSE 'no_valid_line'
    END AS reason
FROM vouchers v
WHERE coalesce(kind IN ('sale', 'return'), true) AND NOT EXISTS (
    FROM present p
    WHERE p.account = v.account AND p.voucher_id = v.voucher_id
        AND p.kind = coalesce(v.kind, p.kind))
