WITH outputs AS (
    SELECT 'step1_extract' AS step_name, _extracted_at AS timed_at FROM landed_invoices
    UNION ALL SELECT 'step3_label_filter', file_modified_at FROM void_requests
    UNION ALL SELECT 'step4_void_automation', run_started_at FROM void_attempts
)
SELECT strftime(run_start, '%Y-%m-%d_%H-%M-%S') AS run_ts, step_name, count(*) AS row_count
FROM (SELECT step_name, min(timed_at) OVER (PARTITION BY CAST(timed_at AS DATE)) AS run_start FROM outputs)
GROUP BY ALL
