SELECT
    count(*) AS total_orders,
    sum(total_amount) AS total_revenue,
    round(CAST(total_revenue * 1000 AS HUGEINT) // total_orders * 0.001, 2) AS avg_order_value
FROM priced_orders
