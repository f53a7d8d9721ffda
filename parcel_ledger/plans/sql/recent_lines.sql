SELECT
    tracking_number, invoice_date, shipment_date, transaction_date,
    CAST(invoice_day AS VARCHAR) AS standardized_invoice_date
FROM parsed_lines
WHERE transaction_day >= '2026-02-21'
