SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, sender_state, receiver_state) AS INTEGER) AS rank_no,
    sender_state,
    receiver_state,
    count(*) AS shipments
FROM invoice_lines
WHERE sender_state <> '' AND receiver_state <> ''
GROUP BY sender_state, receiver_state
QUALIFY rank_no <= 20
