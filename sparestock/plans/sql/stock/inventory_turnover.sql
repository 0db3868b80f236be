-- Mean stock and sales per category, at net cost, between the first and the last snapshot.
-- uses: planned_products, firm_sales
WITH span AS (
    SELECT min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
        count(DISTINCT snapshot_date) AS snapshots
    FROM stock_snapshots),
held AS (
    SELECT text_key(sku) AS sku_key, sum(on_hand) / (SELECT snapshots FROM span) AS units
    FROM stock_snapshots
    WHERE on_hand > 0
    GROUP BY 1),
sold AS (
    SELECT sku AS sku_key, sum(quantity) AS units
    FROM firm_sales
    SEMI JOIN span ON sale_date BETWEEN first_day AND last_day
    GROUP BY 1)
SELECT coalesce(category, '') AS category, count(*) AS skus,
    coalesce(sum(held.units * net_cost), 0) AS mean_stock_value,
    coalesce(sum(sold.units * net_cost), 0) AS sold_value,
    sold_value / (SELECT last_day - first_day + 1 FROM span) * 365 / nullif(mean_stock_value, 0)
        AS turns_per_year
FROM planned_products
LEFT JOIN held USING (sku_key)
LEFT JOIN sold USING (sku_key)
GROUP BY 1
