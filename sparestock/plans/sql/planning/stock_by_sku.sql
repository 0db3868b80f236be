-- Totals per SKU over the warehouses where some is available.
-- uses: current_snapshot
SELECT sku_key AS sku, sum(available) AS available, sum(on_hand) AS on_hand,
    sum(reserved) AS reserved, max(synced_at) AS last_sync
FROM current_snapshot s
WHERE sku_key IS NOT NULL AND s.available > 0
GROUP BY sku_key
