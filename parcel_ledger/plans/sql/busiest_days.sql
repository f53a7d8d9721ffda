SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, transaction_day) AS INTEGER) AS rank_no,
    transaction_day,
    count(*) AS line_count
FROM parsed_lines
WHERE transaction_day IS NOT NULL
GROUP BY transaction_day
QUALIFY rank_no <= 10
