-- Every path from a bundle down to a part, walked link by link.
-- uses: bundle_links
WITH RECURSIVE paths(bundle_sku, sku, units, passed) AS (
    SELECT bundle_sku, sku, units, [bundle_sku] FROM bundle_links
    UNION ALL
    SELECT p.bundle_sku, l.sku, p.units * l.units, list_append(p.passed, p.sku)
    FROM paths p
    JOIN bundle_links l ON l.bundle_sku = p.sku
    WHERE NOT list_contains(p.passed, p.sku))
SELECT bundle_sku, sku AS part_sku, sum(units) AS units, max(len(passed))::INT AS depth
FROM paths
WHERE sku NOT IN (SELECT bundle_sku FROM bundle_links)
    AND bundle_sku NOT IN (SELECT bundle_sku FROM paths WHERE list_contains(passed, sku))
GROUP BY 1, 2
