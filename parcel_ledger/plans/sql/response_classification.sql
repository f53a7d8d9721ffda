SELECT DISTINCT
    tracking_number,
    request_timestamp,
    outcome,
    CASE
        WHEN NOT answered THEN NULL
        WHEN coalesce(json_array_length(body, '$.trackResponse.shipment'), 0) = 0 THEN 'No shipment data found'
        WHEN coalesce(json_array_length(body, '$.trackResponse.shipment[0].package'), 0) = 0
            THEN 'No package data found'
        WHEN activity_count = 0 THEN 'No activity data found'
        WHEN activity_count > 1 THEN 'Has ' || activity_count || ' activity records (expected exactly 1)'
        WHEN outcome = 'label_only' THEN 'Matches label-only criteria exactly'
        WHEN says_label THEN 'Description matches but code/type differs: ' || first_code || '/' || first_type
        ELSE 'Different status description: ''' || first_description || ''''
    END AS reason
FROM parsed_calls
