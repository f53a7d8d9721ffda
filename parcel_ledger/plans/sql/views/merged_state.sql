WITH updates AS (
    SELECT
        tracking_number,
        CASE
            WHEN NOT login_success OR NOT billing_center_success THEN 'error'
            WHEN dispute_status IN ('error', 'voided', 'no_dispute_button') THEN dispute_status
        END AS status,
        attempted_at AS updated_at,
        account_number,
        CASE
            WHEN NOT login_success THEN 'Login failed: ' || coalesce(error_message, 'Unknown error')
            WHEN status = 'error' THEN coalesce(error_message, 'Unknown error')
            ELSE ''
        END AS error_message
    FROM void_attempts
)
SELECT tracking_number, status, updated_at, account_number, error_message
FROM (
    SELECT *, 1 AS priority FROM updates WHERE status IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 0 AS priority FROM void_state
)
QUALIFY row_number() OVER (PARTITION BY tracking_number ORDER BY updated_at DESC, priority DESC) = 1
