SELECT
    count(*) AS total_records,
    count(DISTINCT tracking_number) AS unique_tracking,
    count(DISTINCT invoice_number) AS unique_invoices,
    count(DISTINCT sender_company_name) AS unique_senders,
    count(DISTINCT receiver_company_name) AS unique_receivers,
    round(sum(net), 2) AS total_net_amount
FROM parsed_lines
WHERE tracking_number <> ''
