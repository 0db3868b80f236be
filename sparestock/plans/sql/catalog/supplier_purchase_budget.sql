-- Units and money that the plan needs per supplier.
-- uses: catalog_with_on_order
SELECT supplier, count(*) AS skus, count(*) FILTER (status = 'CRITICO') AS critical_skus,
    count(*) FILTER (need > 0) AS skus_to_buy, sum(suggested)::BIGINT AS suggested_units,
    sum(need)::BIGINT AS needed_units, sum(need * net_cost) AS needed_value
FROM (
    SELECT *, coalesce(units_to_order, 0) AS suggested,
        greatest(suggested - greatest(on_order, 0), 0) AS need
    FROM catalog_with_on_order)
GROUP BY supplier
