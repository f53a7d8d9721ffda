WITH checked AS (
    SELECT
        invoice_number, invoice_date, invoice_amount, invoice_currency_code, tracking_number, sender_company_name,
        receiver_company_name, charge_description, net_amount, transaction_date, shipment_date, account_number
    FROM invoice_lines
),
cells AS (SELECT *, true AS is_cell FROM checked UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*))))
SELECT
    column_name,
    count(*) FILTER (text <> '') AS valid_count,
    count(*) FILTER (is_cell AND text IS NULL) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    null_count + empty_count AS missing_count,
    100 * valid_count / nullif(count(is_cell), 0) AS completeness_pct
FROM (FROM (SELECT count(COLUMNS(*)) FROM checked) UNPIVOT (non_null FOR column_name IN (COLUMNS(*))))
LEFT JOIN cells USING (column_name)
GROUP BY column_name
