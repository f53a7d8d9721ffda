UNPIVOT (
    SELECT count(DISTINCT nullif(COLUMNS([
        'invoice_number', 'tracking_number', 'account_number', 'sender_company_name', 'receiver_company_name'
    ]), ''))
    FROM invoice_lines
) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values
