-- The 89-to-79-day window after the nightly extraction of 2026-02-28.
WITH cursor_time AS (SELECT greatest(max(import_time), TIMESTAMP '2025-12-01') AS moment FROM landed_invoices),
old AS (
    SELECT * EXCLUDE (_row_id, _extracted_at, _source_table, _load_id, invoice_day, net, invoice_total)
    FROM parsed_landed
    WHERE transaction_day BETWEEN '2025-12-01' AND '2025-12-11'
),
fresh AS (
    SELECT * EXCLUDE (invoice_day, shipment_day, net, invoice_total, carrier_number)
    FROM tidy_lines
    WHERE transaction_day BETWEEN '2025-12-01' AND '2025-12-11' AND import_time >= (SELECT moment FROM cursor_time)
)
SELECT *, false AS is_new FROM old
UNION ALL
SELECT *, true FROM fresh WHERE CAST(to_json(fresh) AS VARCHAR) NOT IN (SELECT CAST(to_json(old) AS VARCHAR) FROM old)
