WITH batch AS (
    SELECT invoice_number, import_time, net
    FROM parsed_lines
    WHERE invoice_number <> '' AND import_time >= coalesce((SELECT max(import_time) FROM landed_invoices), import_time)
    QUALIFY import_time = max(import_time) OVER (PARTITION BY invoice_number)
),
merged AS (
    SELECT *, if(invoice_number IN (SELECT invoice_number FROM landed_invoices), 'replaced', 'inserted') AS change_kind
    FROM batch
    UNION ALL
    SELECT invoice_number, import_time, net, 'kept' FROM parsed_landed ANTI JOIN batch USING (invoice_number)
)
SELECT invoice_number, count(*) AS line_count, max(import_time) AS last_import, sum(net) AS net_total, change_kind
FROM merged
GROUP BY invoice_number, change_kind
