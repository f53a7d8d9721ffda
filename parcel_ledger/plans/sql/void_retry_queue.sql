SELECT
    username,
    count(*) AS shipments,
    count(*) FILTER (status = 'error') AS retries,
    count(DISTINCT account_key) AS accounts,
    list_sort(list(DISTINCT tracking_number))[1:3] AS sample_numbers
FROM (SELECT DISTINCT tracking_number, account_key, username FROM keyed_requests WHERE username IS NOT NULL)
LEFT JOIN void_state USING (tracking_number)
WHERE coalesce(status, '') NOT IN ('voided', 'already_voided', 'no_dispute_button')
GROUP BY username
