-- Distinct sales lines per SKU and week.
-- uses: clean_sales
SELECT text_key(s.sku) AS sku, date_trunc('week', sale_date)::DATE AS week_start,
    count(*) AS lines, sum(quantity) AS units,
    coalesce(sum(quantity) FILTER (is_quote), 0) AS quoted_units
FROM (SELECT DISTINCT * FROM clean_sales) s
GROUP BY 1, 2
