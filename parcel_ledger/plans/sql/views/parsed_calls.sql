WITH bodies AS (
    SELECT *, if(json_valid(response_json) AND regexp_matches(response_json, '^\s*\{'), response_json, NULL) AS body
    FROM tracking_responses
),
packages AS (
    SELECT
        *,
        coalesce(response_status_code < 400 AND body IS NOT NULL, false) AS answered,
        json_extract(body, '$.trackResponse.shipment[0].package[0]') AS package
    FROM bodies
),
fields AS (
    SELECT
        *,
        CAST(if(answered, coalesce(json_array_length(package, '$.activity'), 0), NULL) AS INTEGER) AS activity_count,
        json_extract(package, '$.activity[*]') AS activities,
        trim(coalesce(package ->> '$.activity[0].status.description', ''), E' \t\n\r\f' || chr(11))
            AS first_description,
        coalesce(package ->> '$.activity[0].status.code', '') AS first_code,
        coalesce(package ->> '$.activity[0].status.type', '') AS first_type,
        package ->> '$.currentStatus.code' AS current_code,
        package ->> '$.currentStatus.description' AS current_description
    FROM packages
)
SELECT
    *,
    first_description = 'Shipper created a label, UPS has not received the package yet.' AS says_label,
    CASE
        WHEN NOT answered THEN 'api_error'
        WHEN activity_count = 1 AND says_label AND first_code = 'MP' AND first_type = 'M' THEN 'label_only'
        ELSE 'excluded'
    END AS outcome,
    CASE
        WHEN response_status_code IS DISTINCT FROM 200 OR (body ->> '$.trackResponse') IS NULL THEN 'error'
        WHEN current_code IS NULL OR current_description IS NULL THEN 'unparsable'
        ELSE 'ok'
    END AS read_result
FROM fields
