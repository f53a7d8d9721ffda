SELECT
    tracking_number,
    request_timestamp,
    response_status_code,
    coalesce(read_result, 'no_response') AS sweep_result,
    if(read_result = 'ok', current_code, NULL) AS status_code,
    if(read_result = 'ok', current_description, NULL) AS status_description
FROM (SELECT DISTINCT tracking_number FROM invoice_lines WHERE trim(tracking_number, ' ') <> '')
LEFT JOIN latest_calls USING (tracking_number)
