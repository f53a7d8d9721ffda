WITH billed AS (
    SELECT carrier_number, CAST(import_time AS DATE) AS billed_on, count(*) AS line_count
    FROM parsed_lines
    WHERE carrier_number IS NOT NULL AND import_time >= '1970-01-01' AND billed_on + 30 <= '2026-02-28'
    GROUP BY ALL
)
SELECT
    carrier_number AS tracking_number,
    billed_on,
    line_count,
    request_timestamp AS checked_at,
    coalesce(c.outcome, 'api_error') AS outcome,
    CASE
        WHEN c.outcome IS NULL THEN 'no_response'
        WHEN answered THEN NULL
        WHEN response_status_code = 429 THEN 'rate_limit'
        WHEN response_status_code >= 400 THEN 'http_error'
        WHEN response_status_code IS NOT NULL OR starts_with(exception_type, 'request.') THEN 'request_exception'
        ELSE 'unexpected_error'
    END AS error_class
FROM billed
LEFT JOIN parsed_calls c
    ON c.tracking_number = carrier_number AND request_timestamp >= billed_on AND request_timestamp < billed_on + 30
QUALIFY row_number() OVER (PARTITION BY carrier_number, billed_on ORDER BY request_timestamp DESC) = 1
