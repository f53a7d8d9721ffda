SELECT record_id, endpoint, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc
FROM api_records
WHERE doc IS NOT NULL
