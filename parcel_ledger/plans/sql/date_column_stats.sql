WITH cells AS (
    SELECT 'invoice_date' AS column_name, nullif(invoice_date, '') AS text, invoice_day AS parsed, true AS is_cell
    FROM parsed_lines
    UNION ALL SELECT 'transaction_date', nullif(transaction_date, ''), transaction_day, true FROM parsed_lines
    UNION ALL SELECT 'shipment_date', nullif(shipment_date, ''), shipment_day, true FROM parsed_lines
    UNION ALL SELECT unnest(['invoice_date', 'transaction_date', 'shipment_date']), NULL, NULL, NULL
)
SELECT
    column_name,
    count(is_cell) AS total_rows,
    count(text) AS filled_rows,
    min(text) AS min_text,
    max(text) AS max_text,
    count(DISTINCT text) AS distinct_texts,
    count(parsed) AS parsable_rows,
    total_rows - parsable_rows AS unparsable_rows,
    100 * parsable_rows / nullif(total_rows, 0) AS parse_pct,
    min(parsed) AS min_day,
    max(parsed) AS max_day,
    count(DISTINCT parsed) AS distinct_days
FROM cells
GROUP BY column_name
