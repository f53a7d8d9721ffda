SELECT
    CASE
        WHEN text = '' THEN 'Empty String'
        WHEN contains(text, '/') AND length(split_part(text, '/', 1)) = 1 THEN 'M/D/YYYY or M/DD/YYYY'
        WHEN contains(text, '/') THEN 'MM/D/YYYY or MM/DD/YYYY'
        WHEN contains(text, '-') THEN 'YYYY-MM-DD'
        ELSE 'Unknown Format'
    END AS format_class,
    count(*) AS line_count,
    count(transaction_day) AS parsable_count,
    list_sort(list(DISTINCT text))[1:5] AS examples
FROM (SELECT trim(coalesce(transaction_date, ''), ' ') AS text, transaction_day FROM parsed_lines)
GROUP BY format_class
