SELECT
    customer_id,
    count(*) AS total_orders,
    sum(total_amount) AS total_spent,
    CAST(sum(quantity) AS BIGINT) AS total_items,
    CAST(min(order_date) AS DATE) AS first_order_date,
    CAST(max(order_date) AS DATE) AS last_order_date,
    CASE WHEN total_spent > 1000 THEN 'VIP' WHEN total_spent > 500 THEN 'Premium' ELSE 'Regular' END AS customer_tier
FROM priced_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
