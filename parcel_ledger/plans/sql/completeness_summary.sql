SELECT
    avg(completeness_pct) AS mean_completeness,
    CAST(count(*) FILTER (completeness_pct >= 95) AS INTEGER) AS excellent_columns,
    CAST(count(*) FILTER (completeness_pct < 50) AS INTEGER) AS poor_columns
FROM column_fill
