SELECT
    (epoch_us(import_time) - epoch_us(origin)) // 3600000000 AS slice_no,
    origin + to_hours(slice_no) AS slice_start,
    origin + to_hours(slice_no + 1) AS slice_end,
    count(*) AS line_count,
    count(DISTINCT nullif(invoice_number, '')) AS invoices
FROM (SELECT *, min(import_time) OVER () AS origin FROM invoice_lines WHERE import_time IS NOT NULL)
GROUP BY slice_no, origin
