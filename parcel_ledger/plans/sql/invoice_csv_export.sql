SELECT
    nullif(invoice_number, '') AS invoice_number,
    nullif(account_number, '') AS account_number,
    nullif(tracking_number, '') AS tracking_number,
    nullif(transaction_date, '') AS transaction_date,
    nullif(charge_description, '') AS charge_description,
    nullif(net_amount, '') AS net_amount,
    nullif(receiver_company_name, '') AS receiver_company_name,
    nullif(package_reference, '') AS package_reference,
    import_time
FROM invoice_lines
