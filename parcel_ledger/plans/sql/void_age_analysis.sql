SELECT
    tracking_number, label_created_date, days_since_label_created, current_status,
    'Label created ' || days_since_label_created || ' days ago and never scanned by the carrier' AS void_reason,
    source_file
FROM unused_labels
WHERE days_since_label_created BETWEEN 15 AND 20
