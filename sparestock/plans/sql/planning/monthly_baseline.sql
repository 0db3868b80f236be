-- The mean month since January of last year.
-- uses: monthly_sales
SELECT sku, count(units) AS months, avg(units) AS baseline_units
FROM monthly_sales
WHERE sale_year >= 2025
GROUP BY sku
HAVING baseline_units > 0
