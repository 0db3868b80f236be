-- Each SKU's root, if its chain has one.
-- uses: sku_ancestors
SELECT sku, max(ancestor) FILTER (is_root) AS root_sku, max(depth) FILTER (is_root) AS depth,
    NOT bool_or(is_root) AS looped
FROM sku_ancestors
GROUP BY sku
