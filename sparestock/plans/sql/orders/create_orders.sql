-- One new order per supplier. Candidate ids are listed in full, and the free ones dealt out.
-- uses: accepted_picks
WITH wanted AS (
    SELECT supplier, sum(quantity)::BIGINT AS total_units,
        arg_min_null(lead_days, command_id) AS days,
        'OC-20260715-' || upper(left(regexp_replace(supplier, '[^\p{L}\p{N}]', '', 'g'), 10))
            AS base,
        row_number() OVER (PARTITION BY base ORDER BY supplier) AS turn
    FROM accepted_picks
    GROUP BY supplier),
taken AS (
    SELECT order_id, regexp_extract(order_id, '^OC-20260715-[^-]*') AS base
    FROM (SELECT order_id FROM purchase_orders UNION SELECT order_id FROM po_lines)),
candidates AS (
    SELECT base, row_number() OVER (PARTITION BY base) AS n
    FROM (SELECT base FROM wanted UNION ALL SELECT base FROM taken)),
free AS (
    SELECT base, order_id, row_number() OVER (PARTITION BY base ORDER BY n) AS turn
    FROM (SELECT *, if(n = 1, base, base || '-' || n) AS order_id FROM candidates)
    ANTI JOIN (SELECT order_id FROM taken) USING (order_id))
SELECT order_id, supplier, DATE '2026-07-15' AS order_date,
    DATE '2026-07-15' + coalesce(nullif(days, 0), 15)::INT AS eta, 'En camino' AS state,
    total_units, '' AS notes
FROM wanted
JOIN free USING (base, turn)
