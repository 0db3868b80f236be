-- Each unknown code compared with every master code of about its length.
-- uses: keyed_sales, current_products
WITH unknown AS (
    SELECT sku, count(*) AS lines
    FROM keyed_sales
    WHERE sku != '' AND sku NOT IN (SELECT sku_key FROM current_products)
    GROUP BY sku),
-- levenshtein counts bytes, so it only narrows the pairs down for a test by characters.
close AS (
    SELECT u.sku, sku_key, unnest(range(length(u.sku) + 1)) AS n
    FROM unknown u
    JOIN current_products ON sku_key != ''
        AND levenshtein(u.sku, sku_key) <= 1 + strlen(u.sku || sku_key) - length(u.sku || sku_key)),
matches AS (
    SELECT DISTINCT sku, sku_key
    FROM close
    WHERE left(sku, n) = left(sku_key, n) AND (substr(sku, n + 2) = substr(sku_key, n + 2)
        OR substr(sku, n + 1) = substr(sku_key, n + 2)
        OR substr(sku, n + 2) = substr(sku_key, n + 1)))
SELECT sku, lines, count(sku_key) AS candidates, min(sku_key) AS suggested_sku
FROM unknown
LEFT JOIN matches USING (sku)
GROUP BY sku, lines
