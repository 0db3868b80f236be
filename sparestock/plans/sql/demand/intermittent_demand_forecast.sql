-- Sizes and gaps smoothed one sale day after another.
-- uses: daily_units
SELECT sku, len(sizes) AS sale_days,
    list_reduce(sizes, lambda level, x: 0.9 * level + 0.1 * x) AS smoothed_size,
    list_reduce(gaps[2:], lambda level, x: 0.9 * level + 0.1 * x) AS smoothed_gap,
    smoothed_size / smoothed_gap AS daily_forecast
FROM (
    SELECT sku, list(units ORDER BY sale_date) AS sizes,
        list(gap::DOUBLE ORDER BY sale_date) AS gaps
    FROM (
        SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY sku ORDER BY sale_date) AS gap
        FROM daily_units
        WHERE sale_date <= DATE '2026-07-15')
    GROUP BY sku
    HAVING count(*) >= 2)
