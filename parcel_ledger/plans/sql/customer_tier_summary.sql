SELECT
    customer_tier,
    count(*) AS customers,
    CAST(sum(total_orders) AS BIGINT) AS total_orders,
    sum(total_spent) AS total_spent,
    avg(total_spent) AS avg_spent
FROM customer_spend
GROUP BY customer_tier
