-- The snapshots made from each day's latest run.
-- uses: stock_items, parsed_responses
SELECT run_date AS snapshot_date, run_at AS synced_at, account, warehouse_id,
    ['CENTRO', 'ONLINE', 'NORTE', 'ADUANA'][warehouse_id - 10] AS warehouse, sku, on_hand, reserved,
    available
FROM stock_items
SEMI JOIN (
    SELECT account, try_cast(request_id AS BIGINT) AS warehouse_id, max(run_at) AS run_at
    FROM parsed_responses
    WHERE feed = 'stock_page' AND readable
    GROUP BY 1, 2, run_date) USING (account, warehouse_id, run_at)
QUALIFY row_number() OVER (
    PARTITION BY run_date, account, warehouse_id, upper(sku) ORDER BY response_id, position) = 1
