WITH deadlines AS (SELECT tracking_number, min(transaction_day) + 90 AS void_by FROM parsed_lines GROUP BY ALL)
SELECT
    tracking_number,
    void_by,
    CAST(void_by - DATE '2026-02-28' AS INTEGER) AS days_left,
    invoice_currency_code,
    sum(net) AS amount_at_stake,
    tracking_number IN (SELECT tracking_number FROM void_requests) AS is_listed,
    status AS prior_status
FROM parsed_lines
JOIN deadlines USING (tracking_number)
JOIN latest_calls USING (tracking_number)
LEFT JOIN void_state USING (tracking_number)
WHERE carrier_number IS NOT NULL
    AND void_by BETWEEN '2026-02-28' AND '2026-03-07'
    AND outcome = 'label_only'
    AND coalesce(status, '') NOT IN ('voided', 'already_voided', 'no_dispute_button')
GROUP BY tracking_number, void_by, invoice_currency_code, status
