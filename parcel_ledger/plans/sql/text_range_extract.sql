SELECT account_number, invoice_number, tracking_number, invoice_date, transaction_date, shipment_date, net_amount
FROM invoice_lines
WHERE transaction_date BETWEEN '2025-08-01' AND '2025-08-31'
