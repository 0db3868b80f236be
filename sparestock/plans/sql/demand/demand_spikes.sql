-- Days far above a SKU's median.
-- uses: daily_units
SELECT *
FROM daily_units
JOIN (
    SELECT sku, median(units) AS median_units, mad(units) AS deviation
    FROM daily_units
    GROUP BY sku
    HAVING count(*) >= 20) USING (sku)
WHERE units > median_units + 10 * greatest(deviation, 1)
