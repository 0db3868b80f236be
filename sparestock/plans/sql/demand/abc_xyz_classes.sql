-- Classes by revenue share and by monthly variation.
-- uses: firm_sales, current_products
WITH sold AS (
    SELECT m.sku, sum(units) * price AS revenue,
        list_stddev_pop(list_resize(list(units), 12, 0)) / (sum(units) / 12) AS variation
    FROM (
        SELECT sku, sum(quantity) AS units
        FROM firm_sales
        WHERE sale_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
        GROUP BY sku, month(sale_date)) m
    JOIN current_products p ON p.sku_key = m.sku
    WHERE price > 0
    GROUP BY m.sku, price),
shares AS (
    SELECT *, sum(revenue) OVER (ORDER BY round(revenue, 6) DESC, sku) AS so_far,
        sum(revenue) OVER () AS everything
    FROM sold)
SELECT sku, revenue, so_far / everything AS cumulative_share,
    CASE
        WHEN round((so_far - revenue) / everything, 6) < 0.8 THEN 'A'
        WHEN round((so_far - revenue) / everything, 6) < 0.95 THEN 'B'
        ELSE 'C'
    END AS abc,
    variation,
    CASE WHEN round(variation, 6) <= 0.5 THEN 'X' WHEN round(variation, 6) <= 1 THEN 'Y' ELSE 'Z'
    END AS xyz
FROM shares
