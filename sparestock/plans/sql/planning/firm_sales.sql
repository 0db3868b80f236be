-- Dated, positive sales lines that are not quotations.
-- uses: keyed_sales
SELECT * FROM keyed_sales WHERE NOT is_quote AND quantity > 0 AND sale_date IS NOT NULL
