SELECT * REPLACE (
    coalesce(CAST(invoice_day AS VARCHAR), invoice_date) AS invoice_date,
    coalesce(CAST(transaction_day AS VARCHAR), transaction_date) AS transaction_date
)
FROM parsed_lines
