-- The numeric, non-zero items of the enabled warehouses.
-- uses: response_items
SELECT run_date, run_at, account, warehouse_id, response_id, position,
    coalesce(stripped(code), '') AS sku,
    figures[1] AS on_hand, figures[2] AS reserved, figures[3] AS available
FROM (
    SELECT *, try_cast(request_id AS BIGINT) AS warehouse_id, item ->> 'Codigo' AS code,
        [try_cast(regexp_extract(coalesce(figure, '0'), '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$')
            AS DOUBLE)
        FOR figure IN json_extract_string(
            item, ['StockActual', 'StockReservado', 'StockConReservas'])] AS figures
    FROM response_items
    WHERE feed = 'stock_page')
WHERE warehouse_id BETWEEN 11 AND 14 AND list_count(figures) = 3
    AND (on_hand != 0 OR reserved != 0)
