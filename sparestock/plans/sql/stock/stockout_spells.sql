-- Runs of dates without stock, found on the full grid of SKUs and snapshot dates.
-- uses: snapshot_calendar, daily_stock, keyed_sales
WITH outages AS (
    SELECT *, step - row_number() OVER (PARTITION BY sku ORDER BY step) AS run
    FROM (FROM (SELECT DISTINCT sku FROM daily_stock), snapshot_calendar)
    LEFT JOIN daily_stock USING (sku, snapshot_date)
    WHERE coalesce(available, 0) <= 0)
SELECT *, (
    SELECT coalesce(sum(quantity), 0)
    FROM keyed_sales k
    WHERE k.sku = s.sku AND quantity > 0 AND sale_date BETWEEN first_date AND last_date)
    AS units_asked
FROM (
    SELECT sku, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
        count(*) AS snapshots, bool_or(next_date IS NULL) AS ongoing
    FROM outages
    GROUP BY sku, run) s
