-- The latest snapshot up to the business day.
SELECT *, text_key(sku) AS sku_key
FROM stock_snapshots
WHERE snapshot_date = (
    SELECT max(snapshot_date) FROM stock_snapshots WHERE snapshot_date <= DATE '2026-07-15')
