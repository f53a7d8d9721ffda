SELECT
    order_id, updated_at, customer_id, status, quantity, unit_price,
    min(batch_no) OVER (PARTITION BY order_id) AS inserted_batch,
    batch_no AS updated_batch
FROM (
    SELECT *, CASE WHEN updated_at < '2026-01-01' THEN 1 WHEN updated_at < '2026-02-01' THEN 2 ELSE 3 END AS batch_no
    FROM shop_orders
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
