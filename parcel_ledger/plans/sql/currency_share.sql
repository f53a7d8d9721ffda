SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, invoice_currency_code) AS INTEGER) AS rank_no,
    invoice_currency_code,
    count(*) AS line_count,
    CAST(round(count(*) * 100000 // sum(count(*)) OVER () * 0.001, 2) AS DOUBLE) AS percentage
FROM invoice_lines
WHERE invoice_currency_code <> ''
GROUP BY invoice_currency_code
QUALIFY rank_no <= 10
