SELECT
    *,
    row_number() OVER (
        ORDER BY import_time DESC NULLS LAST, invoice_number NULLS LAST, tracking_number NULLS LAST,
            charge_description NULLS LAST, net_amount NULLS LAST, transaction_date NULLS LAST, whole_line
    ) AS row_no
FROM invoice_lines whole_line
QUALIFY row_no BETWEEN 1001 AND 2000
