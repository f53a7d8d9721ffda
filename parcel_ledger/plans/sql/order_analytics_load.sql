SELECT
    order_id, customer_id, order_date, subtotal, discount_amount, total_amount,
    total_amount > 200 AS is_high_value,
    CASE WHEN total_amount > 300 THEN 'large' WHEN total_amount > 100 THEN 'medium' ELSE 'small' END AS order_size
FROM priced_orders
