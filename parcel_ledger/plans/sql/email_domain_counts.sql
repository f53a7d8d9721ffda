SELECT
    email_domain,
    count(*) AS user_count,
    row_number() OVER (ORDER BY user_count DESC, email_domain NULLS LAST) AS rank_no
FROM flat_users
GROUP BY email_domain
