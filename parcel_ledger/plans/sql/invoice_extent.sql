SELECT
    count(*) AS row_count,
    min(transaction_day) AS first_day,
    max(transaction_day) AS last_day,
    count(nullif(tracking_number, '')) AS tracking_rows,
    count(DISTINCT nullif(tracking_number, '')) AS tracking_numbers
FROM parsed_lines
