-- The day that each date text of the two invoice tables means. Texts that are no date are absent or null.
SELECT text, CAST(try_strptime(trim(text, ' '), ['%Y-%m-%d', '%m/%d/%Y']) AS DATE) AS parsed
FROM (
    SELECT unnest([invoice_date, transaction_date, shipment_date]) AS text FROM invoice_lines
    UNION
    SELECT unnest([invoice_date, transaction_date]) FROM landed_invoices
)
WHERE regexp_full_match(text, ' *(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}) *') AND NOT contains(text, '0000')
