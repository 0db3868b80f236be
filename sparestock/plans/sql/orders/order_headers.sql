-- The last header row of each order.
SELECT *, coalesce(state IN ('En camino', 'Recibido parcial'), false) AS is_open
FROM purchase_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id DESC) = 1
