SELECT
    invoice_number, account_number, transaction_date, shipment_date, charge_description, net_amount, import_time,
    shipment_day,
    CAST(dense_rank() OVER (ORDER BY shipment_day DESC NULLS LAST) AS INTEGER) AS recency_rank
FROM parsed_lines
WHERE tracking_number = '1Z0000000000000000'
