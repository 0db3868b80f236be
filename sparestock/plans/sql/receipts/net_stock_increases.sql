-- SKUs whose stock rose by more than was returned.
-- uses: compared_stock
SELECT sku, stock_today, stock_before, stock_today - stock_before AS gross_increase, returned,
    gross_increase - returned AS net_increase
FROM compared_stock
WHERE gross_increase > 0 AND net_increase > 0
