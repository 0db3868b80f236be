-- Each calendar month's latest units over the baseline.
-- uses: monthly_sales, monthly_baseline
SELECT sku, sale_month, sale_year AS source_year, units / baseline_units AS coef
FROM monthly_sales
JOIN monthly_baseline USING (sku)
QUALIFY sale_year = max(sale_year) OVER (PARTITION BY sku, sale_month)
