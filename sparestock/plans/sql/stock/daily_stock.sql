-- Totals per SKU and snapshot date.
SELECT text_key(s.sku) AS sku, snapshot_date, sum(s.on_hand) AS on_hand,
    sum(s.available) AS available, sum(s.available) FILTER (s.available > 0) AS sellable
FROM stock_snapshots s
WHERE s.sku IS NOT NULL
GROUP BY 1, 2
