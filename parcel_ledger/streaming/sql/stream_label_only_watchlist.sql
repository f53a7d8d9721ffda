SELECT
    tracking_number,
    min(request_timestamp) FILTER (outcome = 'label_only') AS first_label_only_at,
    max(request_timestamp) FILTER (outcome = 'label_only') AS last_label_only_at,
    max(request_timestamp) AS last_checked_at,
    arg_max(outcome, request_timestamp) = 'label_only' AS still_label_only
FROM parsed_calls
WHERE answered
GROUP BY tracking_number
HAVING first_label_only_at IS NOT NULL
