WITH RECURSIVE nights AS (SELECT CAST(DATE '2026-02-15' + INTERVAL (n) DAY AS DATE) AS run_date FROM range(14) t (n)),
seen AS (
    SELECT run_date, transaction_day, import_time, count(*) AS line_count
    FROM nights JOIN parsed_lines
        ON transaction_day BETWEEN run_date - 89 AND run_date - 79 AND import_time < run_date + INTERVAL 2 HOUR
    GROUP BY ALL
),
cursors (run_date, cursor_after) AS (
    SELECT DATE '2026-02-14', CAST(NULL AS TIMESTAMP)
    UNION ALL
    SELECT
        c.run_date + 1,
        greatest(c.cursor_after, (
            SELECT max(import_time) FROM seen s WHERE s.run_date = c.run_date + 1 AND import_time >= s.run_date - 89
        ))
    FROM cursors c
    WHERE c.run_date < DATE '2026-02-28'
),
loaded AS (
    SELECT transaction_day, import_time, line_count, min(s.run_date) AS loaded_on
    FROM seen s JOIN cursors c ON c.run_date = s.run_date - 1
    WHERE import_time >= greatest(c.cursor_after, s.run_date - 89)
    GROUP BY ALL
)
SELECT
    n.run_date,
    (SELECT CAST(coalesce(sum(line_count), 0) AS BIGINT) FROM seen s WHERE s.run_date = n.run_date) AS window_lines,
    (SELECT CAST(coalesce(sum(line_count), 0) AS BIGINT) FROM loaded WHERE loaded_on = n.run_date) AS loaded_lines,
    (
        SELECT CAST(coalesce(sum(s.line_count), 0) AS BIGINT)
        FROM seen s LEFT JOIN loaded USING (transaction_day, import_time)
        WHERE s.run_date = n.run_date AND coalesce(loaded_on > s.run_date, true)
    ) AS skipped_lines,
    (SELECT CAST(coalesce(sum(line_count), 0) AS BIGINT) FROM loaded WHERE loaded_on <= n.run_date) AS total_lines,
    cursor_after
FROM nights n JOIN cursors USING (run_date)
