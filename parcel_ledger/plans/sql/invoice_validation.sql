SELECT
    'duplicate_invoice_number' AS check_name, count(*) AS failing_rows, count(DISTINCT invoice_number) AS failing_values
FROM (SELECT * FROM invoice_lines WHERE invoice_number <> '' QUALIFY count(*) OVER (PARTITION BY invoice_number) > 1)
UNION ALL
SELECT 'invalid_invoice_amount', count(*), count(DISTINCT invoice_amount)
FROM parsed_lines WHERE invoice_amount <> '' AND invoice_total IS NULL
UNION ALL
SELECT 'future_invoice_date', count(*), count(DISTINCT invoice_date)
FROM parsed_lines WHERE invoice_day > '2026-02-28'
