WITH newest AS (
    SELECT * FROM parsed_calls
    WHERE answered AND source_file GLOB '*tracking*.json'
    QUALIFY row_number() OVER (PARTITION BY tracking_number ORDER BY request_timestamp DESC) = 1
),
steps AS (SELECT tracking_number, current_description, source_file, unnest(activities) AS activity FROM newest)
SELECT
    tracking_number,
    CAST(min(try_strptime(regexp_extract(activity ->> '$.date', '^\d{8}$'), '%Y%m%d')) AS DATE) AS label_created_date,
    CAST(DATE '2026-02-28' - label_created_date AS INTEGER) AS days_since_label_created,
    current_description AS current_status,
    source_file
FROM steps
GROUP BY tracking_number, current_description, source_file
HAVING bool_and((activity ->> '$.status.type') IS NOT DISTINCT FROM 'M')
