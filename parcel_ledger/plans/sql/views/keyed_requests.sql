SELECT r.*, l.username
FROM (SELECT *, right(nullif(account_number, ''), 6) AS account_key FROM void_requests) r
LEFT JOIN best_logins l USING (account_key)
