WITH amounts AS (
    SELECT 'net_amount' AS column_name, net AS amount FROM parsed_lines
    UNION ALL SELECT 'invoice_amount', invoice_total FROM parsed_lines WHERE invoice_total >= 0
    UNION ALL VALUES ('net_amount', NULL), ('invoice_amount', NULL)
)
SELECT
    column_name,
    count(amount) AS amount_count,
    round(sum(amount), 2) AS total_amount,
    CAST(round(CAST(sum(amount) * 1000 AS HUGEINT) // count(amount) * 0.001, 2) AS DECIMAL(18, 2)) AS avg_amount,
    round(min(amount), 2) AS min_amount,
    round(max(amount), 2) AS max_amount
FROM amounts
GROUP BY column_name
