WITH sizes AS (
    SELECT
        (SELECT count(*) FROM invoice_lines) AS source_rows,
        (SELECT count(*) FROM landed_invoices) AS landed_rows,
        (SELECT max(import_time) FROM invoice_lines) AS source_latest,
        (SELECT max(import_time) FROM landed_invoices) AS landed_latest
)
SELECT
    source_rows,
    landed_rows,
    if(source_rows = 0, 0, 100 * landed_rows / source_rows) AS coverage_pct,
    greatest(source_rows - landed_rows, 0) AS missing_rows,
    source_latest,
    landed_latest,
    source_latest IS NOT DISTINCT FROM landed_latest AS up_to_date
FROM sizes
