SELECT
    invoice_number, account_number, tracking_number, invoice_date, transaction_date, charge_description, net_amount,
    import_time, 'invoice_lines' AS _source_table
FROM tidy_lines
WHERE transaction_day BETWEEN '2025-12-01' AND '2026-02-27' AND import_time >= '2025-12-01'
