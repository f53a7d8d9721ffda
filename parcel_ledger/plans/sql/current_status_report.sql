SELECT
    read_result,
    if(read_result = 'ok', current_code, NULL) AS status_code,
    if(read_result = 'ok', current_description, NULL) AS status_description,
    count(*) AS tracking_numbers
FROM latest_calls
GROUP BY ALL
