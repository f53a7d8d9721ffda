SELECT tracking_number, request_timestamp, source_file, outcome, activity_count FROM parsed_calls
