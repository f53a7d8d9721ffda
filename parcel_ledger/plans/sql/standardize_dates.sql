SELECT
    invoice_number, tracking_number, invoice_date, transaction_date, shipment_date,
    coalesce(CAST(invoice_day AS VARCHAR), invoice_date) AS invoice_date_std,
    coalesce(CAST(transaction_day AS VARCHAR), transaction_date) AS transaction_date_std,
    coalesce(CAST(shipment_day AS VARCHAR), shipment_date) AS shipment_date_std,
    transaction_day
FROM parsed_lines
