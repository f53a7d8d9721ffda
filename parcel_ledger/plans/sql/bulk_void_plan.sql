WITH shown AS (
    SELECT account_key, list(number) AS numbers
    FROM (SELECT account_key, trim(cell_text, E' \t\n\r\f' || chr(11)) AS number FROM history_cells)
    WHERE starts_with(number, '1Z') AND length(number) = 18
    GROUP BY account_key
)
SELECT
    tracking_number,
    account_number,
    account_key,
    coalesce(list_contains(numbers, tracking_number), false) AS is_visible,
    CASE
        WHEN numbers IS NULL THEN 'Not visible on filtered page'
        WHEN NOT is_visible THEN 'Not visible on filtered page (outside date range or already voided)'
    END AS message
FROM newest_requests LEFT JOIN shown USING (account_key)
WHERE username IS NOT NULL
