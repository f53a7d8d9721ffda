SELECT
    l.account_number,
    invoice_currency_code,
    count(DISTINCT tracking_number) AS label_only_numbers,
    coalesce(sum(net), 0) AS billed_amount,
    coalesce(sum(net) FILTER (status IN ('voided', 'already_voided')), 0) AS voided_amount,
    billed_amount - voided_amount AS open_amount
FROM parsed_lines l JOIN latest_calls USING (tracking_number) LEFT JOIN void_state USING (tracking_number)
WHERE carrier_number IS NOT NULL AND outcome = 'label_only'
GROUP BY l.account_number, invoice_currency_code
