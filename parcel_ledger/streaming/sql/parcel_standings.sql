SELECT DISTINCT
    l.tracking_number,
    l.account_number,
    coalesce(c.outcome, 'api_error') AS outcome,
    c.request_timestamp AS checked_at,
    s.status AS void_status,
    CASE
        WHEN s.status IN ('voided', 'already_voided', 'no_dispute_button') THEN 'settled'
        WHEN c.outcome = 'label_only' THEN 'to_void'
        WHEN c.outcome = 'excluded' THEN 'used'
        ELSE 'to_check'
    END AS standing
FROM parsed_lines l
LEFT JOIN latest_calls c ON c.tracking_number = l.tracking_number
LEFT JOIN merged_state s ON s.tracking_number = l.tracking_number
WHERE l.carrier_number IS NOT NULL AND l.transaction_day BETWEEN DATE '2026-02-28' - 89 AND DATE '2026-02-28'
