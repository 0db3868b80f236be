-- Lifetime firm sales per SKU.
-- uses: firm_sales
SELECT sku, count(DISTINCT sale_date) AS sale_days, sum(quantity) AS total_units,
    min(sale_date) AS first_sale, max(sale_date) AS last_sale,
    round((total_units / (last_sale - first_sale + 1))::DECIMAL(30, 6), 2)::DOUBLE AS daily_demand
FROM firm_sales
GROUP BY sku
