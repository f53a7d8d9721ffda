SELECT
    transaction_day,
    count(*) AS line_count,
    count(DISTINCT transaction_date) AS spellings,
    count(DISTINCT nullif(tracking_number, '')) AS tracking_numbers
FROM parsed_lines
WHERE import_time IS NOT NULL AND transaction_day BETWEEN '2025-07-01' AND '2025-12-31'
GROUP BY transaction_day
