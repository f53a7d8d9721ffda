SELECT _row_id, invoice_number, account_number, tracking_number, transaction_date, net_amount, import_time, _load_id
FROM parsed_landed
WHERE transaction_day BETWEEN '2025-12-01' AND '2025-12-11'
