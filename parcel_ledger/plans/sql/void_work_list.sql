SELECT
    tracking_number,
    r.account_number,
    account_key,
    username,
    status AS prior_status,
    CASE
        WHEN account_key IS NULL THEN 'no_account'
        WHEN username IS NULL THEN 'no_login'
        WHEN status IN ('voided', 'already_voided', 'no_dispute_button', 'error') THEN 'skip'
        ELSE 'todo'
    END AS next_action
FROM newest_requests r LEFT JOIN void_state USING (tracking_number)
