-- Units per SKU and month of the last 24 months.
-- uses: keyed_sales
SELECT sku, year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
    sum(quantity) AS units
FROM keyed_sales
WHERE sale_date >= DATE '2024-07-15'
GROUP BY ALL
