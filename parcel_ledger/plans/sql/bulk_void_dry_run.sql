SELECT
    account_key,
    count(*) AS shipments,
    list_sort(list(tracking_number))[1:3] AS sample_numbers,
    greatest(count(*) - 3, 0) AS not_shown
FROM newest_requests
WHERE username IS NOT NULL
GROUP BY account_key
