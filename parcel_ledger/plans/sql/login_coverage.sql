WITH accounts AS (
    SELECT
        right(account_number, 6) AS account_key,
        count(*) AS line_count,
        count(DISTINCT carrier_number) AS carrier_numbers
    FROM parsed_lines
    WHERE account_number <> ''
    GROUP BY account_key
),
known AS (
    SELECT trim(account_number, E' \t\n\r\f' || chr(11)) AS account_key, count(*) AS logins
    FROM account_logins
    GROUP BY account_key
)
SELECT
    accounts.*,
    coalesce(logins, 0) AS login_rows,
    CASE WHEN username IS NOT NULL THEN 'usable' WHEN logins > 0 THEN 'unusable' ELSE 'none' END AS coverage
FROM accounts LEFT JOIN known USING (account_key) LEFT JOIN best_logins USING (account_key)
