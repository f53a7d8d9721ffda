SELECT DISTINCT ON (tracking_number, parsed_lines.account_number)
    tracking_number,
    coalesce(account_number, '') AS account_number,
    replace(first_description, ',', ';') AS status_description,
    first_code AS status_code,
    first_type AS status_type,
    '20260228_020000' AS date_processed
FROM parsed_lines JOIN latest_calls USING (tracking_number)
WHERE carrier_number IS NOT NULL AND DATE '2026-02-28' - transaction_day BETWEEN 60 AND 99 AND outcome = 'label_only'
