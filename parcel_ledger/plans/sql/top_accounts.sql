SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, account_number) AS INTEGER) AS rank_no,
    account_number,
    count(*) AS record_count,
    count(DISTINCT tracking_number) AS unique_tracking_numbers
FROM invoice_lines
WHERE account_number <> ''
GROUP BY account_number
QUALIFY rank_no <= 20
