SELECT DISTINCT tracking_number, account_number
FROM parsed_lines
WHERE carrier_number IS NOT NULL AND DATE '2026-02-28' - transaction_day BETWEEN 60 AND 89
