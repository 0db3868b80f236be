-- Current totals per SKU with a breakdown by account and warehouse.
-- uses: current_snapshot
SELECT sku_key AS sku, sum(s.on_hand) AS on_hand, sum(s.reserved) AS reserved,
    sum(s.available) AS available, max(synced_at) AS last_sync,
    string_agg(account || '/' || warehouse || ':' || round(s.available)::BIGINT, ' | '
        ORDER BY account, warehouse_id, s.sku) AS warehouse_detail
FROM current_snapshot s
WHERE sku_key IS NOT NULL
GROUP BY sku_key
