SELECT
    tracking_number,
    count(DISTINCT (transaction_date, invoice_number)) AS combinations,
    min(transaction_day) AS first_day,
    max(transaction_day) AS last_day
FROM parsed_lines
WHERE trim(tracking_number, ' ') <> ''
GROUP BY tracking_number
