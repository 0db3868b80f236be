-- The snapshot dates in order, each with its neighbours.
SELECT snapshot_date, row_number() OVER w AS step, lag(snapshot_date) OVER w AS previous_date,
    lead(snapshot_date) OVER w AS next_date
FROM (SELECT DISTINCT snapshot_date FROM stock_snapshots)
WINDOW w AS (ORDER BY snapshot_date)
