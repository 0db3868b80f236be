-- The first usable item of the latest run, per warehouse and SKU.
-- uses: stock_items
SELECT account, warehouse_id, upper(i.sku) AS sku, on_hand, reserved, available, run_at AS synced_at
FROM stock_items i
QUALIFY row_number() OVER (
    PARTITION BY account, warehouse_id, upper(i.sku)
    ORDER BY run_at DESC, response_id, position) = 1
