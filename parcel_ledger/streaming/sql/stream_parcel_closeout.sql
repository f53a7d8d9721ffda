WITH parcels AS (
    SELECT tracking_number, transaction_day, transaction_day + 90 AS period_end, count(*) AS line_count
    FROM parsed_lines
    WHERE carrier_number IS NOT NULL AND import_time >= transaction_day AND import_time < period_end
    GROUP BY ALL
),
answers AS (
    SELECT
        p.tracking_number,
        transaction_day,
        max(request_timestamp) AS checked_at,
        arg_max(outcome, request_timestamp) AS last_outcome
    FROM parcels p JOIN parsed_calls c USING (tracking_number)
    WHERE answered AND request_timestamp >= transaction_day AND request_timestamp < period_end
    GROUP BY ALL
),
voids AS (
    SELECT p.tracking_number, transaction_day, min(attempted_at) AS voided_at
    FROM parcels p JOIN void_attempts USING (tracking_number)
    WHERE login_success AND billing_center_success AND dispute_status = 'voided'
        AND attempted_at >= transaction_day AND attempted_at < period_end
    GROUP BY ALL
)
SELECT
    tracking_number,
    transaction_day,
    line_count,
    checked_at,
    voided_at,
    if(voided_at IS NOT NULL, 'voided', coalesce(last_outcome, 'api_error')) AS final_result
FROM parcels
LEFT JOIN answers USING (tracking_number, transaction_day)
LEFT JOIN voids USING (tracking_number, transaction_day)
WHERE period_end <= '2026-02-28'
