-- The best month of last year.
-- uses: keyed_sales
SELECT DISTINCT ON (sku) sku, month(sale_date)::INT AS peak_month, sum(quantity) AS peak_units
FROM keyed_sales
WHERE year(sale_date) = 2025
GROUP BY 1, 2
ORDER BY sku, peak_units DESC NULLS LAST, 2
