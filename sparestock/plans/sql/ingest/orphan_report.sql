-- Codes on the new sales lines that the master lacks.
-- uses: ingest_sales, voucher_listings, parsed_responses
SELECT (SELECT max(run_date) FROM parsed_responses) AS detected_on, sku,
    first(product_name ORDER BY response_id, position) AS product_name,
    first(account ORDER BY response_id, position) AS account,
    trunc(sum(quantity))::BIGINT AS units_sold
FROM ingest_sales
JOIN voucher_listings USING (account, voucher_id)
ANTI JOIN products USING (sku)
WHERE nth = 1
GROUP BY sku
