SELECT
    _load_id,
    count(*) AS row_count,
    count(DISTINCT _source_table) AS source_tables,
    min(_extracted_at) AS first_extraction,
    max(_extracted_at) AS last_extraction,
    min(import_time) AS first_import,
    max(import_time) AS last_import
FROM landed_invoices
GROUP BY _load_id
