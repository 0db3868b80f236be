-- The seven not-null tests.
-- uses: clean_sales, clean_stock, clean_returns, current_snapshot
SELECT model, column_name, rows_checked, rows_checked - filled AS failing_rows,
    rows_checked = filled AS passed, source_nulls
FROM (
    SELECT 'clean_sales' AS model, 'voucher_id' AS column_name, count(*) AS rows_checked,
        count(voucher_id) AS filled,
        (SELECT count(*) - count(voucher_id) FROM raw_sales) AS source_nulls FROM clean_sales
    UNION ALL SELECT 'clean_sales', 'sku', count(*), count(sku),
        (SELECT count(*) - count(sku) FROM raw_sales) FROM clean_sales
    UNION ALL SELECT 'clean_sales', 'quantity', count(*), count(quantity),
        (SELECT count(*) - count(quantity) FROM raw_sales) FROM clean_sales
    UNION ALL SELECT 'clean_stock', 'sku', count(*), count(sku),
        (SELECT count(*) - count(sku) FROM current_snapshot) FROM clean_stock
    UNION ALL SELECT 'clean_stock', 'available', count(*), count(available),
        (SELECT count(*) - count(available) FROM current_snapshot) FROM clean_stock
    UNION ALL SELECT 'clean_returns', 'sku', count(*), count(sku),
        (SELECT count(*) - count(sku) FROM raw_returns) FROM clean_returns
    UNION ALL SELECT 'clean_returns', 'quantity', count(*), count(quantity),
        (SELECT count(*) - count(quantity) FROM raw_returns) FROM clean_returns)
