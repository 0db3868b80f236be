-- Planned products per supplier.
-- uses: planned_products
SELECT supplier, count(*) AS total_skus, row_number() OVER (ORDER BY supplier) AS position
FROM planned_products
GROUP BY supplier
