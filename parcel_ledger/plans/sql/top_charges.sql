SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, charge_description) AS INTEGER) AS rank_no,
    charge_description,
    count(*) AS frequency
FROM invoice_lines
WHERE charge_description <> ''
GROUP BY charge_description
QUALIFY rank_no <= 10
