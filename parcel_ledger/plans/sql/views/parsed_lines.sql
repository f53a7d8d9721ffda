SELECT
    l.*,
    t.parsed AS transaction_day,
    i.parsed AS invoice_day,
    s.parsed AS shipment_day,
    n.parsed AS net,
    a.parsed AS invoice_total,
    CASE WHEN starts_with(l.tracking_number, '1Z') THEN l.tracking_number END AS carrier_number
FROM invoice_lines l
LEFT JOIN text_days t ON t.text = l.transaction_date
LEFT JOIN text_days i ON i.text = l.invoice_date
LEFT JOIN text_days s ON s.text = l.shipment_date
LEFT JOIN text_amounts n ON n.text = l.net_amount
LEFT JOIN text_amounts a ON a.text = l.invoice_amount
