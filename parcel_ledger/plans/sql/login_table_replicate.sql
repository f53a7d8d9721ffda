SELECT
    primary_key_for_updating, account_number, account_type, carrier_login, company_name, notes, updated_at,
    carrier_password IS NOT NULL AS has_password
FROM account_logins
