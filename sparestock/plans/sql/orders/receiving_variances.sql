-- What staff counted for open orders against what those orders still expected.
-- uses: order_headers
WITH counts AS (
    SELECT order_id, text_key(sku) AS sku, sum(quantity)::BIGINT AS counted
    FROM (SELECT DISTINCT * FROM order_commands)
    WHERE action = 'receive' AND sku IS NOT NULL AND quantity >= 0
    GROUP BY ALL),
lines AS (
    SELECT order_id, text_key(sku) AS sku,
        sum(greatest(coalesce(ordered, 0) - coalesce(received, 0), 0))::BIGINT AS expected
    FROM po_lines
    WHERE sku IS NOT NULL AND order_id IN (SELECT order_id FROM counts)
    GROUP BY ALL)
SELECT order_id, sku, coalesce(l.expected, 0) AS expected, coalesce(c.counted, 0) AS counted,
    coalesce(c.counted, 0) - coalesce(l.expected, 0) AS variance,
    CASE
        WHEN l.expected IS NULL THEN 'unordered'
        WHEN variance = 0 THEN 'match'
        WHEN c.counted IS NULL THEN 'uncounted'
        WHEN variance < 0 THEN 'short'
        ELSE 'over'
    END AS finding
FROM lines l
FULL JOIN counts c USING (order_id, sku)
WHERE order_id IN (SELECT order_id FROM order_headers WHERE is_open)
