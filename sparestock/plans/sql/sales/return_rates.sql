-- Units sold and returned in the last year.
-- uses: firm_sales
SELECT sku, coalesce(went, 0) AS sold, coalesce(came, 0) AS returned,
    sold - returned AS net_units, returned / went AS return_rate
FROM (
    SELECT sku, sum(quantity) AS went
    FROM firm_sales
    WHERE sale_date BETWEEN DATE '2025-07-16' AND DATE '2026-07-15'
    GROUP BY 1)
FULL JOIN (
    SELECT text_key(r.sku) AS sku, sum(quantity) AS came
    FROM raw_returns r
    WHERE return_date BETWEEN DATE '2025-07-16' AND DATE '2026-07-15' AND quantity > 0
        AND r.sku IS NOT NULL
    GROUP BY 1) USING (sku)
