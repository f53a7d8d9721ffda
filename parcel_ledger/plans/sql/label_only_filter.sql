SELECT tracking_number, account_number, coalesce(outcome, 'api_error') AS outcome, activity_count
FROM (
    SELECT DISTINCT tracking_number, account_number
    FROM parsed_lines
    WHERE carrier_number IS NOT NULL AND DATE '2026-02-28' - transaction_day IN (88, 89)
)
LEFT JOIN latest_calls USING (tracking_number)
