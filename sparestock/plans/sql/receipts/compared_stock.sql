-- Per SKU, its stock and rows in the two latest snapshots, and yesterday's returns.
SELECT s.*, coalesce(r.returned, 0) AS returned
FROM (
    SELECT text_key(t.sku) AS sku,
        coalesce(sum(available) FILTER (age = 1), 0) AS stock_today,
        coalesce(sum(available) FILTER (age = 2), 0) AS stock_before,
        count(*) FILTER (age = 1) AS rows_today, count(*) FILTER (age = 2) AS rows_before
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age,
            count(DISTINCT snapshot_date) OVER () AS dates
        FROM stock_snapshots
        WHERE snapshot_date <= DATE '2026-07-15') t
    WHERE t.sku IS NOT NULL AND dates > 1
    GROUP BY 1) s
LEFT JOIN (
    SELECT text_key(t.sku) AS sku, sum(quantity) AS returned
    FROM raw_returns t
    WHERE return_date = DATE '2026-07-14'
    GROUP BY 1) r USING (sku)
