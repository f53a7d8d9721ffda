WITH parcels AS (
    SELECT
        carrier_number AS tracking_number,
        CAST(date_trunc('month', min(transaction_day)) AS DATE) AS month_start,
        carrier_number IN (SELECT tracking_number FROM void_requests) AS is_listed
    FROM parsed_lines
    WHERE carrier_number IS NOT NULL
    GROUP BY carrier_number
)
SELECT
    month_start,
    count(*) AS billed,
    count(outcome) AS tracked,
    count(*) FILTER (outcome = 'label_only') AS label_only,
    count(*) FILTER (outcome = 'label_only' AND is_listed) AS listed,
    count(*) FILTER (outcome = 'label_only' AND is_listed AND status IN ('voided', 'already_voided')) AS voided
FROM parcels LEFT JOIN latest_calls USING (tracking_number) LEFT JOIN void_state USING (tracking_number)
GROUP BY month_start
