WITH fill AS (
    UNPIVOT (
        SELECT 100 * count(nullif(COLUMNS([
            'invoice_number', 'invoice_date', 'invoice_amount', 'invoice_currency_code', 'tracking_number',
            'sender_company_name', 'receiver_company_name', 'charge_description', 'net_amount'
        ]), '')) / nullif(count(*), 0)
        FROM landed_invoices
    ) ON COLUMNS(*) INTO NAME column_name VALUE pct
)
SELECT
    count(*) AS total_rows,
    count(DISTINCT nullif(invoice_number, '')) AS invoices,
    (
        SELECT count(*)
        FROM (SELECT 1 FROM landed_invoices WHERE invoice_number <> '' GROUP BY invoice_number HAVING count(*) > 1)
    ) AS repeated_invoices,
    min(invoice_day) AS first_invoice_day,
    max(invoice_day) AS last_invoice_day,
    count(*) FILTER (invoice_day > '2026-02-28') AS future_rows,
    count(*) FILTER (invoice_amount <> '' AND invoice_total IS NULL) AS invalid_amounts,
    min(import_time) AS first_import,
    max(import_time) AS last_import,
    count(DISTINCT _load_id) AS loads,
    (SELECT avg(pct) FROM fill) AS mean_completeness,
    (SELECT CAST(count(*) AS INTEGER) FROM fill WHERE pct >= 95) AS excellent_columns,
    (SELECT CAST(count(*) AS INTEGER) FROM fill WHERE pct < 50) AS poor_columns
FROM parsed_landed
