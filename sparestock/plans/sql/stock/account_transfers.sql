-- The units that each account with stock to spare gives to each that needs some.
-- uses: planned_products, firm_sales, current_snapshot
WITH figures AS (
    SELECT sku_key, account, sum(demand) AS demand, sum(stock) AS stock
    FROM (
        SELECT sku AS sku_key, account, quantity AS demand, 0 AS stock
        FROM firm_sales
        WHERE sale_date >= DATE '2026-07-15' - 90 AND sale_date < DATE '2026-07-15'
        UNION ALL
        SELECT sku_key, account, 0, coalesce(available, 0) FROM current_snapshot)
    GROUP BY ALL),
balances AS (
    SELECT sku, account,
        floor((stock - demand / 90 * greatest(lead_days + safety_days, 0))::DECIMAL(30, 6))::BIGINT
            AS balance
    FROM figures
    JOIN planned_products USING (sku_key)
    WHERE lead_days + safety_days IS NOT NULL),
ranges AS (
    SELECT *, sum(abs(balance)) OVER (
        PARTITION BY sku, sign(balance) ORDER BY abs(balance) DESC, account) AS high
    FROM balances)
SELECT sku, g.account AS from_account, t.account AS to_account,
    (least(g.high, t.high) - greatest(g.high - g.balance, t.high + t.balance))::BIGINT AS units,
    g.balance AS spare, -t.balance AS need
FROM ranges g
JOIN ranges t USING (sku)
WHERE g.balance > 0 AND t.balance < 0 AND units > 0
