-- Rows per snapshot and warehouse.
SELECT snapshot_date, warehouse, count(*) AS sku_rows,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY sku_rows DESC, warehouse)::INT
        AS position
FROM stock_snapshots
GROUP BY snapshot_date, warehouse
