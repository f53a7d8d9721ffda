SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, sender_state) AS INTEGER) AS rank_no,
    sender_state,
    count(*) AS shipments
FROM invoice_lines
WHERE sender_state <> ''
GROUP BY sender_state
QUALIFY rank_no <= 10
