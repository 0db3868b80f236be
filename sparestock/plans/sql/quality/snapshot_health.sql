-- Each warehouse's rows on each day, compared in full with the ones it reported before.
WITH syncs AS (
    SELECT account, warehouse_id, snapshot_date, count(*) AS sku_rows,
        list((sku, on_hand, reserved, available) ORDER BY sku) AS content,
        max(count(*)) OVER (PARTITION BY account, warehouse_id ORDER BY snapshot_date
            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM stock_snapshots
    WHERE snapshot_date <= DATE '2026-07-15'
    GROUP BY account, warehouse_id, snapshot_date),
days AS (
    SELECT account, warehouse_id, unnest(generate_series(min(snapshot_date),
        DATE '2026-07-15', INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM syncs
    GROUP BY account, warehouse_id)
SELECT d.snapshot_date, d.account, d.warehouse_id, coalesce(s.sku_rows, 0) AS sku_rows,
    b.sku_rows AS rows_before, s.usual_rows,
    CASE
        WHEN s.sku_rows IS NULL THEN 'missing'
        WHEN s.sku_rows < 0.8 * s.usual_rows THEN 'shrunk'
        WHEN s.content IS NOT DISTINCT FROM b.content THEN 'unchanged'
        WHEN b.sku_rows < 0.8 * b.usual_rows OR b.snapshot_date < d.snapshot_date - 1
            THEN 'recovered'
        ELSE 'ok'
    END AS finding
FROM days d
LEFT JOIN syncs s USING (account, warehouse_id, snapshot_date)
ASOF LEFT JOIN syncs b ON b.account = d.account AND b.warehouse_id = d.warehouse_id
    AND d.snapshot_date > b.snapshot_date
