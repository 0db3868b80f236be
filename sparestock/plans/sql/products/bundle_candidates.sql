-- All pairs of all baskets, counted.
-- uses: keyed_sales
WITH items AS (
    SELECT DISTINCT account, voucher_id, sku
    FROM keyed_sales
    WHERE voucher_id IS NOT NULL AND NOT is_quote AND quantity > 0),
supported AS (SELECT *, count(*) OVER (PARTITION BY sku) AS baskets FROM items),
kits AS (
    SELECT text_key(component_sku) AS sku, list(DISTINCT text_key(bundle_sku)) AS within
    FROM bundles
    WHERE bundle_sku IS NOT NULL
    GROUP BY 1)
SELECT sku_a, sku_b, together,
    together * (SELECT count(DISTINCT (account, voucher_id)) FROM items) / apart AS lift,
    coalesce(list_has_any(ka.within, kb.within), false) AS already_bundled
FROM (
    SELECT a.sku AS sku_a, b.sku AS sku_b, a.baskets * b.baskets AS apart, count(*) AS together
    FROM supported a
    JOIN supported b USING (account, voucher_id)
    WHERE a.sku < b.sku
    GROUP BY ALL
    HAVING together >= 5)
LEFT JOIN kits ka ON ka.sku = sku_a
LEFT JOIN kits kb ON kb.sku = sku_b
