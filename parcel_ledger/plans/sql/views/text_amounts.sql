-- The amount that each money text of the two invoice tables means.
SELECT text, TRY_CAST(trim(text, ' ') AS DECIMAL(18, 3)) AS parsed
FROM (
    SELECT unnest([net_amount, invoice_amount]) AS text FROM invoice_lines
    UNION
    SELECT unnest([net_amount, invoice_amount]) FROM landed_invoices
)
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
