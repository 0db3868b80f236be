-- Active plain products with their supplier's terms.
-- uses: current_products
SELECT p.sku_key, p.sku, p.product_name, p.category, coalesce(p.cost, 0) AS cost,
    coalesce(nullif(stripped(p.supplier), ''), 'SIN PROVEEDOR') AS supplier,
    round((coalesce(p.cost, 0) / 1.21)::DECIMAL(30, 6), 2)::DOUBLE AS net_cost,
    t.lead_days, t.safety_days
FROM current_products p
LEFT JOIN supplier_terms t
    ON string_split(t.supplier_id, '.')[1] = string_split(p.supplier_id, '.')[1]
WHERE p.state = 'Activo' AND p.kind = 'Producto'
QUALIFY row_number() OVER (PARTITION BY p.sku_key ORDER BY t.row_id DESC) = 1
