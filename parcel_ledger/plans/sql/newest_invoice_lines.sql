SELECT
    CAST(row_number() OVER (
        ORDER BY import_time DESC NULLS LAST, invoice_number NULLS LAST, tracking_number NULLS LAST,
            charge_description NULLS LAST, net_amount NULLS LAST, transaction_date NULLS LAST
    ) AS INTEGER) AS row_no,
    import_time, invoice_number, tracking_number, charge_description, net_amount, transaction_date
FROM invoice_lines
QUALIFY row_no <= 100000
