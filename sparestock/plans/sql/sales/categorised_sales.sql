-- Firm sales with their month and category.
-- uses: firm_sales, current_products
SELECT s.* REPLACE (coalesce(origin, '') AS origin), strftime(sale_date, '%Y-%m') AS month,
    coalesce(category, '') AS category
FROM firm_sales s
LEFT JOIN current_products p ON p.sku_key = s.sku
