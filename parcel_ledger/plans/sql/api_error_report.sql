WITH calls AS (
    SELECT DISTINCT
        tracking_number,
        request_timestamp,
        CASE
            WHEN answered THEN NULL
            WHEN response_status_code = 429 THEN 'rate_limit'
            WHEN response_status_code >= 400 THEN 'http_error'
            WHEN response_status_code < 400 OR starts_with(exception_type, 'request.') THEN 'request_exception'
            ELSE 'unexpected_error'
        END AS error_class
    FROM parsed_calls
)
SELECT
    CAST(request_timestamp AS DATE) AS call_day,
    error_class,
    count(*) AS failed_calls,
    count(DISTINCT tracking_number) AS tracking_numbers,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM calls later
        WHERE later.tracking_number = c.tracking_number
            AND later.request_timestamp > c.request_timestamp AND later.error_class IS NULL
    )) AS recovered_calls
FROM calls c
WHERE error_class IS NOT NULL
GROUP BY call_day, error_class
