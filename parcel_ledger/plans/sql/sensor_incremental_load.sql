-- A reading is loaded by the first run that sees it, unless an earlier run saw one that was taken later.
WITH readings AS (
    SELECT
        reading_id,
        read_at,
        min(received_at) AS received_at,
        CAST(least(greatest(CAST(min(received_at) AS DATE) - DATE '2026-02-22', 1), 4) AS INTEGER) AS load_run
    FROM sensor_readings
    GROUP BY reading_id, read_at
),
cursors AS (SELECT load_run, max(read_at) AS newest FROM readings GROUP BY load_run)
SELECT r.* FROM readings r ANTI JOIN cursors c ON c.load_run < r.load_run AND c.newest > r.read_at
