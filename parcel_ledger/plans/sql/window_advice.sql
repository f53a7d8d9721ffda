WITH stores AS (
    SELECT 'source' AS store_name, tracking_number, transaction_day, true AS is_line FROM parsed_lines
    UNION ALL SELECT 'landed', tracking_number, transaction_day, true FROM parsed_landed
    UNION ALL SELECT unnest(['source', 'landed']), NULL, NULL, NULL
)
SELECT
    store_name,
    count(is_line) AS total_rows,
    count(DISTINCT tracking_number) FILTER (is_carrier) AS carrier_numbers,
    min(transaction_day) FILTER (is_carrier) AS min_day,
    max(transaction_day) FILTER (is_carrier) AS max_day,
    CAST(DATE '2026-02-28' - min_day AS INTEGER) AS suggested_start_days,
    CAST(DATE '2026-02-28' - max_day AS INTEGER) AS suggested_end_days,
    count(*) FILTER (is_carrier AND DATE '2026-02-28' - transaction_day BETWEEN 30 AND 89) AS rows_in_window,
    coalesce(suggested_start_days >= 30 AND suggested_end_days <= 89, false) AS has_overlap
FROM (SELECT *, starts_with(tracking_number, '1Z') AS is_carrier FROM stores)
GROUP BY store_name
