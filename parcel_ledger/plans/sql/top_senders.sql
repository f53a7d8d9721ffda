SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, sender_company_name) AS INTEGER) AS rank_no,
    sender_company_name,
    count(*) AS shipments,
    count(DISTINCT tracking_number) AS unique_packages,
    round(sum(net), 2) AS total_amount
FROM parsed_lines
WHERE sender_company_name <> ''
GROUP BY sender_company_name
QUALIFY rank_no <= 15
