SELECT
    CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank_no,
    customer_id, total_spent, total_orders, customer_tier
FROM customer_spend
QUALIFY rank_no <= 3
