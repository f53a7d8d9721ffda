WITH newest AS (
    SELECT * FROM parsed_calls
    WHERE answered
    QUALIFY row_number() OVER (PARTITION BY tracking_number ORDER BY request_timestamp DESC) = 1
),
steps AS (SELECT tracking_number, request_timestamp, unnest(activities) AS activity FROM newest)
SELECT
    tracking_number,
    updated_at AS voided_at,
    request_timestamp AS checked_at,
    CAST(count(*) AS INTEGER) AS movements,
    CAST(min(try_strptime(regexp_extract(activity ->> '$.date', '^\d{8}$'), '%Y%m%d')) AS DATE) AS first_movement,
    first_movement > CAST(updated_at AS DATE) AS moved_after_void
FROM void_state JOIN steps USING (tracking_number)
WHERE status IN ('voided', 'already_voided') AND (activity ->> '$.status.type') IN ('I', 'X', 'D')
GROUP BY tracking_number, updated_at, request_timestamp
