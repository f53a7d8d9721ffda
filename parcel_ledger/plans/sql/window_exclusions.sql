SELECT
    tracking_number,
    transaction_date,
    CASE
        WHEN transaction_date IS NULL THEN 'NULL value'
        WHEN transaction_date = '' THEN 'Empty string'
        ELSE 'Outside date range'
    END AS reason
FROM parsed_lines
WHERE carrier_number IS NOT NULL
    AND (transaction_day IS NULL OR transaction_day NOT BETWEEN '2025-12-01' AND '2025-12-20')
