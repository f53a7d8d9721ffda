SELECT
    trim(account_number, E' \t\n\r\f' || chr(11)) AS account_key,
    primary_key_for_updating,
    account_type,
    carrier_login AS username,
    count(*) OVER (PARTITION BY account_key) AS usable_logins
FROM account_logins
WHERE account_number IS NOT NULL
    AND contains(account_type, 'Primary') AND carrier_login IS NOT NULL AND carrier_password IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY primary_key_for_updating DESC) = 1
