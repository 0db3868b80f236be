-- Current rows with a SKU and units available.
-- uses: current_snapshot
SELECT * EXCLUDE (snapshot_date, sku_key)
FROM current_snapshot
WHERE sku IS NOT NULL AND available > 0
