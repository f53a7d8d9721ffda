SELECT
    count(*) AS total_processed,
    count(*) FILTER (outcome = 'label_only') AS total_label_only,
    count(*) FILTER (outcome = 'excluded') AS total_excluded,
    total_processed - total_label_only - total_excluded AS total_errors,
    CAST(round(total_label_only * 10000 // nullif(total_processed, 0) * 0.01, 1) AS DOUBLE) AS label_only_rate,
    avg(processing_time_seconds) AS avg_seconds,
    min(processing_time_seconds) AS min_seconds,
    max(processing_time_seconds) AS max_seconds
FROM (
    SELECT DISTINCT tracking_number, account_number
    FROM parsed_lines
    WHERE carrier_number IS NOT NULL AND DATE '2026-02-28' - transaction_day BETWEEN 30 AND 89
)
LEFT JOIN latest_calls USING (tracking_number)
