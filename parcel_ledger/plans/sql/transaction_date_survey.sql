SELECT
    transaction_date,
    count(*) AS line_count,
    row_number() OVER (ORDER BY transaction_date DESC) AS text_rank,
    transaction_day AS parsed_day,
    CAST(DATE '2026-02-28' - transaction_day AS INTEGER) AS days_ago
FROM parsed_lines
WHERE transaction_date <> ''
GROUP BY transaction_date, transaction_day
