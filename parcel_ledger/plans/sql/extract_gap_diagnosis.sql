-- The n-th copy of a source line pairs with the n-th equal landed row.
WITH source_copies AS (
    SELECT
        transaction_day, import_time,
        to_json((invoice_number, tracking_number, charge_description, net_amount, import_time, transaction_day))
            AS line,
        row_number() OVER (PARTITION BY line) AS copy_no
    FROM parsed_lines
),
landed_copies AS (
    SELECT
        transaction_day,
        to_json((invoice_number, tracking_number, charge_description, net_amount, import_time, transaction_day))
            AS line,
        row_number() OVER (PARTITION BY line) AS copy_no
    FROM parsed_landed
)
SELECT
    coalesce(s.transaction_day, l.transaction_day) AS transaction_day,
    count(s.line) AS source_lines,
    count(l.line) AS landed_lines,
    count(*) FILTER (s.line = l.line) AS matched_lines,
    count(*) FILTER (
        l.line IS NULL AND s.import_time >= coalesce((SELECT max(import_time) FROM landed_invoices), s.import_time)
    ) AS pending_lines,
    source_lines - matched_lines - pending_lines AS lost_lines,
    count(*) FILTER (s.line IS NULL) AS surplus_lines
FROM source_copies s FULL JOIN landed_copies l ON s.line = l.line AND s.copy_no = l.copy_no
GROUP BY 1
