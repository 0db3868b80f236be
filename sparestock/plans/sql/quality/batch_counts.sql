-- Rows read, kept and dropped by each step of the waiting load.
-- uses: parsed_responses, response_items, voucher_headers, new_voucher_items, ingest_sales
-- uses: ingest_returns, sync_stock, newest_export, unprocessed_invoices
SELECT *, rows_in - rows_out AS rows_dropped
FROM (
    SELECT 'responses' AS step, count(*) AS rows_in, count(*) FILTER (readable) AS rows_out
    FROM parsed_responses
    UNION ALL SELECT 'listings', count(*), (SELECT count(*) FROM voucher_headers)
    FROM response_items WHERE feed = 'voucher_page'
    UNION ALL SELECT k || '_vouchers', (SELECT count(*) FROM voucher_headers WHERE kind = k),
        (SELECT count(DISTINCT (account, voucher_id)) FROM new_voucher_items WHERE kind = k)
    FROM unnest(['sale', 'return']) kinds(k)
    UNION ALL SELECT 'sale_items', count(*), (SELECT count(*) FROM ingest_sales)
    FROM new_voucher_items WHERE kind = 'sale'
    UNION ALL SELECT 'return_items', count(*), (SELECT count(*) FROM ingest_returns)
    FROM new_voucher_items WHERE kind = 'return'
    UNION ALL SELECT 'stock_items', count(*), (SELECT count(*) FROM sync_stock)
    FROM response_items WHERE feed = 'stock_page'
    UNION ALL SELECT 'invoices', count(*), (SELECT count(*) FROM unprocessed_invoices)
    FROM newest_export)
