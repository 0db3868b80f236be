-- Days from order to first invoice per supplier.
-- uses: order_headers
SELECT coalesce(text_key(h.supplier), '') AS supplier, count(*) AS deliveries,
    quantile_cont(delivered - order_date, 0.5) AS median_days,
    quantile_cont(delivered - order_date, 0.9) AS p90_days, avg(eta - order_date) AS promised_days,
    avg((delivered <= eta)::INT) AS on_time_share
FROM order_headers h
JOIN (
    SELECT order_id, min(processed_on) AS delivered
    FROM (SELECT unnest(string_split(orders_note, ', ')) AS order_id, * FROM invoice_ledger)
    GROUP BY 1) USING (order_id)
WHERE eta IS NOT NULL AND order_date <= delivered
GROUP BY 1
