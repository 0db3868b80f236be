-- How many of each bundle the stock allows.
-- uses: bundle_links, consolidated_stock
SELECT bundle_sku, count(*) AS components, min(allowed) AS buildable,
    first(sku ORDER BY allowed, sku) AS limiting_sku
FROM (
    SELECT *, floor(greatest(available, 0) / units)::BIGINT AS allowed
    FROM bundle_links
    LEFT JOIN consolidated_stock USING (sku))
GROUP BY bundle_sku
