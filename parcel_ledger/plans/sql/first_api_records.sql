SELECT record_id, endpoint, payload, fetched_at, row_number() OVER (ORDER BY record_id) AS row_no
FROM api_records
QUALIFY row_no <= 1000
