-- The plan by urgency, with the units on order.
-- uses: purchase_plan, on_order_units
SELECT row_number() OVER (ORDER BY priority, units_to_order DESC NULLS LAST, p.sku) AS position,
    supplier, p.sku, product_name, status, priority, stock, projected_daily_demand, days_of_cover,
    units_to_order, coalesce(on_order, 0) AS on_order, lead_days, net_cost
FROM purchase_plan p
LEFT JOIN on_order_units o ON o.sku = text_key(p.sku)
