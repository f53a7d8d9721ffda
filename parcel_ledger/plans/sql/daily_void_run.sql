WITH listed AS (
    SELECT DISTINCT tracking_number, account_number, right(nullif(account_number, ''), 6) AS account_key
    FROM nightly_snapshot JOIN latest_calls USING (tracking_number)
    WHERE starts_with(tracking_number, '1Z') AND DATE '2026-02-28' - transaction_day IN (88, 89)
        AND outcome = 'label_only'
)
SELECT
    tracking_number,
    coalesce(listed.account_number, '') AS account_number,
    account_key,
    username,
    status AS prior_status,
    CASE
        WHEN account_key IS NULL THEN 'no_account'
        WHEN username IS NULL THEN 'no_login'
        WHEN status IN ('voided', 'already_voided', 'no_dispute_button', 'error') THEN 'skip'
        ELSE 'todo'
    END AS next_action
FROM listed LEFT JOIN best_logins USING (account_key) LEFT JOIN void_state USING (tracking_number)
