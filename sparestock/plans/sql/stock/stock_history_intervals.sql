-- Runs of unchanged figures per place. A run starts where the preceding snapshot differs.
-- uses: snapshot_calendar
WITH compared AS (
    SELECT *, lag([step + 1, on_hand, reserved, available])
        OVER (PARTITION BY account, warehouse_id, sku ORDER BY step)
        IS DISTINCT FROM [step, on_hand, reserved, available] AS starts
    FROM stock_snapshots
    JOIN snapshot_calendar USING (snapshot_date)
    WHERE sku IS NOT NULL)
SELECT account, warehouse_id, sku, min(snapshot_date) AS valid_from,
    arg_max_null(next_date, step) AS valid_to, count(*) AS snapshots, on_hand, reserved, available
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY account, warehouse_id, sku ORDER BY step) AS run
    FROM compared)
GROUP BY account, warehouse_id, sku, run, on_hand, reserved, available
