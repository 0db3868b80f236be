-- Stock changes that sales and returns do not explain.
-- uses: snapshot_calendar, daily_stock, firm_sales
WITH periods AS (FROM snapshot_calendar WHERE previous_date IS NOT NULL),
closing AS (
    SELECT snapshot_date, sku, on_hand AS closed
    FROM periods JOIN daily_stock USING (snapshot_date)),
opening AS (
    SELECT p.snapshot_date, sku, on_hand AS opened
    FROM periods p JOIN daily_stock s ON s.snapshot_date = p.previous_date),
outgoing AS (
    SELECT snapshot_date, sku, sum(quantity) AS went
    FROM periods JOIN firm_sales ON sale_date >= previous_date AND sale_date < snapshot_date
    GROUP BY ALL),
incoming AS (
    SELECT snapshot_date, text_key(r.sku) AS sku, sum(quantity) AS came
    FROM periods JOIN raw_returns r ON return_date >= previous_date AND return_date < snapshot_date
    WHERE quantity > 0 AND r.sku IS NOT NULL
    GROUP BY 1, 2)
SELECT snapshot_date, sku, coalesce(closed, 0) - coalesce(opened, 0) AS stock_change,
    coalesce(went, 0) AS sold, coalesce(came, 0) AS returned,
    stock_change + sold - returned AS unexplained
FROM closing
FULL JOIN opening USING (snapshot_date, sku)
FULL JOIN outgoing USING (snapshot_date, sku)
FULL JOIN incoming USING (snapshot_date, sku)
WHERE round(unexplained, 6) != 0
