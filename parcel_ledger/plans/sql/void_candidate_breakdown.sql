WITH candidates AS (SELECT * FROM unused_labels WHERE days_since_label_created BETWEEN 15 AND 20)
SELECT 'status' AS breakdown, coalesce(current_status, 'Unknown') AS item, count(*) AS item_count
FROM candidates GROUP BY 2
UNION ALL SELECT 'age', CAST(days_since_label_created AS VARCHAR), count(*) FROM candidates GROUP BY 2
UNION ALL SELECT 'source_file', source_file, count(*) FROM candidates GROUP BY 2
UNION ALL SELECT 'total', 'candidates', count(*) FROM candidates
UNION ALL
SELECT 'total', 'files_analyzed', count(DISTINCT source_file)
FROM tracking_responses WHERE source_file GLOB '*tracking*.json'
