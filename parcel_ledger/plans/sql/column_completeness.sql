SELECT
    *,
    CASE
        WHEN completeness_pct >= 95 THEN 'Excellent'
        WHEN completeness_pct >= 80 THEN 'Good'
        WHEN completeness_pct >= 50 THEN 'Fair'
        WHEN completeness_pct >= 0 THEN 'Poor'
    END AS quality_band
FROM column_fill
