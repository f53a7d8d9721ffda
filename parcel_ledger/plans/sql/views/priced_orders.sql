WITH newest AS (
    SELECT
        *, CAST(unit_price AS DECIMAL(38, 2)) * quantity AS subtotal, coalesce(discount_percent, 0) * 0.01 AS discount
    FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT
    *,
    round(subtotal * discount, 2) AS discount_amount,
    round(subtotal * (1 - discount) + coalesce(shipping_cost, 0), 2) AS total_amount
FROM newest
WHERE subtotal IS NOT NULL AND order_date IS NOT NULL
