SELECT
    customer_id,
    total_orders,
    total_spent,
    total_spent AS customer_lifetime_value,
    round(CAST(total_spent * 1000 AS HUGEINT) // total_orders * 0.001, 2) AS avg_order_value,
    total_items,
    first_order_date,
    last_order_date,
    CAST(DATE '2026-02-28' - first_order_date AS INTEGER) AS days_since_first_order,
    CAST(DATE '2026-02-28' - last_order_date AS INTEGER) AS days_since_last_order,
    CAST(round(30000 * total_orders // greatest(days_since_first_order, 1) * 0.001, 2) AS DECIMAL(18, 2))
        AS order_frequency,
    customer_tier,
    days_since_last_order <= 30 AS is_active
FROM customer_spend
