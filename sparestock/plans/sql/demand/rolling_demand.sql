-- Daily units with trailing totals.
-- uses: daily_units
SELECT *, sum(units) OVER (w RANGE INTERVAL 6 DAYS PRECEDING) AS units_7d,
    sum(units) OVER (w RANGE INTERVAL 29 DAYS PRECEDING) AS units_30d,
    sum(units) OVER (w RANGE INTERVAL 89 DAYS PRECEDING) AS units_90d
FROM daily_units
WINDOW w AS (PARTITION BY sku ORDER BY sale_date)
