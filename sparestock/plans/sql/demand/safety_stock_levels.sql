-- Safety stock from the spread of 365 daily totals.
-- uses: daily_units, planned_products
SELECT p.sku, lead_days, safety_days, list_avg(days) AS mean_units,
    list_stddev_pop(days) AS deviation, 1.645 * deviation * sqrt(lead_days) AS safety_units,
    safety_units / mean_units AS needed_days,
    safety_days IS NULL OR safety_days < round(needed_days, 6) AS too_low
FROM planned_products p
JOIN (
    SELECT sku, list_resize(list(units), 365, 0) AS days
    FROM daily_units
    WHERE DATE '2026-07-15' - sale_date BETWEEN 1 AND 365
    GROUP BY sku) s ON s.sku = p.sku_key
WHERE lead_days > 0
