SELECT
    window_name,
    count(is_line) AS line_count,
    count(DISTINCT tracking_number) FILTER (trim(tracking_number, ' ') <> '') AS tracking_numbers,
    count(DISTINCT carrier_number) AS carrier_numbers
FROM (
    VALUES ('89-88', 89, 88), ('89-79', 89, 79), ('89-50', 89, 50), ('89-30', 89, 30), ('89-1', 89, 1),
        ('last-20', 20, NULL), ('all', NULL, NULL)
) w (window_name, start_days, end_days)
LEFT JOIN (SELECT *, DATE '2026-02-28' - transaction_day AS days_back, true AS is_line FROM parsed_lines)
    ON (start_days IS NULL OR days_back <= start_days) AND (end_days IS NULL OR days_back >= end_days)
GROUP BY window_name
