SELECT scenario, min_days, max_days, count(tracking_number) AS candidates
FROM (
    VALUES ('Standard (15-20 days)', 15, 20), ('Extended (10-25 days)', 10, 25), ('Critical (20-30 days)', 20, 30)
) bands (scenario, min_days, max_days)
LEFT JOIN unused_labels ON days_since_label_created BETWEEN min_days AND max_days
GROUP BY ALL
