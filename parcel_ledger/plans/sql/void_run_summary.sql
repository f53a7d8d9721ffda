SELECT
    run_started_at,
    count(*) AS attempts,
    count(*) FILTER (login_success) AS logins_ok,
    count(*) FILTER (billing_center_success) AS billing_reached,
    count(*) FILTER (error_message <> '') AS error_count,
    count(*) FILTER (dispute_status = 'voided') AS voided,
    attempts - voided AS not_voided,
    CAST(round(billing_reached * 10000 // attempts * 0.01, 1) AS DOUBLE) AS billing_rate,
    CAST(round(voided * 10000 // attempts * 0.01, 1) AS DOUBLE) AS void_rate
FROM (SELECT DISTINCT ON (tracking_number, attempted_at) * FROM void_attempts)
GROUP BY run_started_at
