-- Firm units per SKU and day.
-- uses: firm_sales
SELECT sku, sale_date, sum(quantity) AS units FROM firm_sales GROUP BY ALL
