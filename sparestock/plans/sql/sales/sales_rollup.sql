-- Sales by month, category and channel with subtotals.
-- uses: categorised_sales
SELECT level::INT AS level, if(level >= 1, s.month, 'TODOS') AS month,
    if(level >= 2, s.category, 'TODOS') AS category, if(level = 3, s.origin, 'TODOS') AS origin,
    count(*) AS lines, sum(quantity) AS units,
    count(DISTINCT (account, voucher_id)) FILTER (voucher_id IS NOT NULL) AS vouchers
FROM (SELECT *, unnest(range(4)) AS level FROM categorised_sales) s
GROUP BY 1, 2, 3, 4
