-- The units of each direct component in each bundle.
SELECT text_key(b.bundle_sku) AS bundle_sku, text_key(component_sku) AS sku,
    sum(units_per_bundle) AS units
FROM bundles b
WHERE b.bundle_sku IS NOT NULL AND component_sku IS NOT NULL AND units_per_bundle > 0
GROUP BY 1, 2
