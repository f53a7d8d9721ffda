-- Means are taken in whole thousandths, because avg() would go through floating point.
SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, charge_description) AS INTEGER) AS rank_no,
    charge_description,
    count(*) AS frequency,
    CAST(round(CAST(sum(net) * 1000 AS HUGEINT) // count(net) * 0.001, 2) AS DECIMAL(18, 2)) AS avg_amount,
    round(sum(net), 2) AS total_amount
FROM parsed_lines
WHERE charge_description <> ''
GROUP BY charge_description
QUALIFY rank_no <= 15
