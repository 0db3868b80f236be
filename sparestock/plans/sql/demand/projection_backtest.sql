-- Flat and seasonal forecasts of six months, each from the sales before it.
-- uses: keyed_sales
WITH seen AS (
    SELECT first_day::DATE AS cutoff, sku, sale_date, quantity
    FROM generate_series(DATE '2026-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) m(first_day)
    JOIN keyed_sales ON sale_date < first_day AND sale_date >= first_day - INTERVAL 24 MONTHS),
coefs AS (
    SELECT cutoff, sku, avg(units) FILTER (y >= year(cutoff) - 1) AS baseline,
        (arg_max_null(units, y) FILTER (m = month(cutoff))) / baseline AS coef
    FROM (
        SELECT cutoff, sku, year(sale_date) AS y, month(sale_date) AS m, sum(quantity) AS units
        FROM seen
        GROUP BY ALL)
    GROUP BY cutoff, sku
    HAVING baseline > 0),
actual AS (
    SELECT date_trunc('month', sale_date)::DATE AS cutoff, sku, sum(quantity) AS sold
    FROM keyed_sales
    GROUP BY ALL)
SELECT cutoff, sku, direct / 90 * day(last_day(cutoff)) AS flat_units,
    flat_units * coalesce(coef, 1) AS seasonal_units, coalesce(sold, 0) AS actual_units,
    ['seasonal', 'tie', 'flat'][2 + sign(round(abs(seasonal_units - actual_units), 6)
        - round(abs(flat_units - actual_units), 6))] AS winner
FROM (
    SELECT cutoff, sku, sum(quantity) AS direct
    FROM seen
    WHERE sale_date >= cutoff - 90
    GROUP BY ALL)
LEFT JOIN coefs USING (cutoff, sku)
LEFT JOIN actual USING (cutoff, sku)
WHERE direct > 0
