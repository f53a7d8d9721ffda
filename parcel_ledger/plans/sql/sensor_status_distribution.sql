SELECT
    status,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(status, ' ')], ' ') AS status_label,
    count(DISTINCT reading_id) AS readings,
    CAST(row_number() OVER (ORDER BY readings DESC, status NULLS LAST) AS INTEGER) AS rank_no
FROM sensor_readings
GROUP BY status
