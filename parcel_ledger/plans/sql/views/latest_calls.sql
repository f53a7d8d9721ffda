SELECT * FROM parsed_calls QUALIFY row_number() OVER (PARTITION BY tracking_number ORDER BY request_timestamp DESC) = 1
