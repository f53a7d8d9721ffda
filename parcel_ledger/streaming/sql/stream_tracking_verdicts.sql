SELECT tracking_number, request_timestamp, response_status_code, outcome, activity_count FROM latest_calls
