SELECT
    tracking_number, account_number, file_name, account_key, if(account_key IS NULL, 'no_account', 'no_login') AS reason
FROM keyed_requests
WHERE username IS NULL
