-- Each SKU's supplier, matched by exact id, and that supplier's terms.
-- uses: current_products
SELECT p.sku_key AS sku, p.supplier_id, p.planning_status, t.supplier_name, t.lead_days,
    t.safety_days
FROM current_products p
LEFT JOIN supplier_terms t USING (supplier_id)
QUALIFY row_number() OVER (PARTITION BY p.sku_key ORDER BY t.row_id DESC) = 1
