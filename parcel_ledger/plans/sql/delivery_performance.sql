WITH answers AS (
    SELECT tracking_number, activities FROM parsed_calls WHERE answered
    QUALIFY row_number() OVER (PARTITION BY tracking_number ORDER BY request_timestamp DESC) = 1
),
scans AS (
    SELECT
        tracking_number,
        place,
        activity ->> '$.status.type' AS kind,
        concat(activity ->> '$.date', ' ', activity ->> '$.time') AS written,
        CASE
            WHEN regexp_full_match(written, '\d{8} ([01]\d|2[0-3])[0-5]\d[0-5]\d') AND NOT starts_with(written, '0000')
            THEN try_strptime(written, '%Y%m%d %H%M%S')
        END AS scanned_at
    FROM (SELECT *, unnest(activities) AS activity, generate_subscripts(activities, 1) AS place FROM answers)
),
parcels AS (
    SELECT
        CAST(date_trunc('week', first_day) AS DATE) AS week_start,
        CASE
            WHEN count(place) = 0 THEN 'no_scans'
            WHEN count(*) FILTER (kind IN ('I', 'X', 'D')) = 0 THEN 'not_moved'
            WHEN bool_or(kind = 'D') THEN 'delivered'
            WHEN arg_min(kind, place) FILTER (kind IN ('I', 'X')) = 'X' THEN 'held'
            ELSE 'in_transit'
        END AS stage,
        epoch(min(scanned_at) FILTER (kind = 'D') - min(scanned_at) FILTER (kind IN ('I', 'X', 'D'))) / 3600 AS transit
    FROM (SELECT carrier_number, min(transaction_day) AS first_day FROM parsed_lines GROUP BY carrier_number)
    LEFT JOIN scans ON tracking_number = carrier_number
    WHERE carrier_number IS NOT NULL
    GROUP BY carrier_number, first_day
)
SELECT
    week_start,
    count(*) AS parcels,
    count(*) FILTER (stage = 'no_scans') AS no_scans,
    count(*) FILTER (stage = 'not_moved') AS not_moved,
    count(*) FILTER (stage = 'delivered') AS delivered,
    count(*) FILTER (stage = 'held') AS held,
    count(*) FILTER (stage = 'in_transit') AS in_transit,
    avg(transit) AS mean_hours,
    list(transit ORDER BY transit NULLS LAST)[(50 * count(transit) + 99) // 100] AS median_hours,
    list(transit ORDER BY transit NULLS LAST)[(95 * count(transit) + 99) // 100] AS p95_hours
FROM parcels
GROUP BY week_start
