SELECT
    username,
    count(*) AS attempts,
    count(*) FILTER (NOT login_success) AS failed_logins,
    count(DISTINCT tracking_number) FILTER (NOT login_success) AS numbers_held_up,
    max(attempted_at) FILTER (NOT login_success) AS last_failure,
    max(attempted_at) FILTER (login_success) AS last_success,
    last_failure = max(attempted_at) AS is_locked_out
FROM (SELECT DISTINCT * FROM void_attempts WHERE username IS NOT NULL)
GROUP BY username
HAVING failed_logins > 0
