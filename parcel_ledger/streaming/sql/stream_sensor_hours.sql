SELECT
    date_trunc('hour', read_at) AS hour_start,
    sensor_id,
    count(*) AS readings,
    CAST(sum(arrivals - 1) AS BIGINT) AS repeats,
    min(reading_value) AS min_value,
    max(reading_value) AS max_value
FROM (SELECT * EXCLUDE (received_at), count(*) AS arrivals FROM sensor_readings GROUP BY ALL)
WHERE read_at >= '1970-01-01' AND read_at < '2026-02-27 02:00'
GROUP BY hour_start, sensor_id
