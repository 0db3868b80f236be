-- The mean index of the months that lead and safety days reach, month by month.
-- uses: planned_products, seasonal_index
SELECT p.sku, count(*)::INT AS months, avg(coalesce(i.coef, 1)) AS coef
FROM planned_products p
JOIN generate_series(DATE '2026-07-01', DATE '2027-06-01', INTERVAL 1 MONTH) m(first_day)
    ON first_day::DATE - DATE '2026-07-15' <= p.lead_days + p.safety_days
LEFT JOIN seasonal_index i ON i.sku = p.sku_key AND i.sale_month = month(first_day)
GROUP BY p.sku
