SELECT
    _load_id,
    column_name,
    count(text) AS non_null_rows,
    count(*) FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d')) AS iso_rows,
    100 * iso_rows / nullif(non_null_rows, 0) AS iso_pct,
    iso_rows = non_null_rows AS all_conform
FROM landed_invoices UNPIVOT INCLUDE NULLS (text FOR column_name IN (invoice_date, transaction_date))
GROUP BY _load_id, column_name
