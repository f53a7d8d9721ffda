SELECT
    CAST(order_date AS DATE) AS summary_date,
    count(*) AS total_orders,
    sum(total_amount) AS total_revenue,
    round(CAST(total_revenue * 1000 AS HUGEINT) // total_orders * 0.001, 2) AS avg_order_value,
    CAST(sum(quantity) AS BIGINT) AS total_items,
    sum(discount_amount) AS total_discounts,
    count(*) FILTER (total_amount > 200) AS high_value_orders,
    CAST(round(high_value_orders * 10000 // total_orders * 0.01, 1) AS DOUBLE) AS high_value_rate
FROM priced_orders
GROUP BY summary_date
