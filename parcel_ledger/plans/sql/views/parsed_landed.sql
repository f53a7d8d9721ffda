SELECT l.*, t.parsed AS transaction_day, i.parsed AS invoice_day, n.parsed AS net, a.parsed AS invoice_total
FROM landed_invoices l
LEFT JOIN text_days t ON t.text = l.transaction_date
LEFT JOIN text_days i ON i.text = l.invoice_date
LEFT JOIN text_amounts n ON n.text = l.net_amount
LEFT JOIN text_amounts a ON a.text = l.invoice_amount
