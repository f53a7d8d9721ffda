SELECT
    date_trunc('hour', import_time) AS hour_start,
    count(*) AS line_count,
    count(carrier_number) AS carrier_lines,
    sum(net) AS net_total
FROM parsed_lines
WHERE import_time IS NOT NULL
GROUP BY hour_start
