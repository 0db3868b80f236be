-- Crossings of the reorder point, found on the full grid of watched SKUs and snapshot dates.
-- uses: sales_by_sku, reorder_terms, snapshot_calendar, daily_stock
WITH watched AS (
    SELECT sku, round(round(
        daily_demand * (coalesce(lead_days, 30) + coalesce(safety_days, 15)), 6))::BIGINT AS point
    FROM sales_by_sku
    LEFT JOIN reorder_terms USING (sku)
    WHERE daily_demand > 0)
SELECT sku, snapshot_date,
    lag(coalesce(sellable, 0)) OVER (PARTITION BY sku ORDER BY step) AS stock_before,
    coalesce(sellable, 0) AS stock, point AS reorder_point
FROM (FROM watched, snapshot_calendar)
LEFT JOIN daily_stock USING (sku, snapshot_date)
QUALIFY stock <= point AND stock_before > point
