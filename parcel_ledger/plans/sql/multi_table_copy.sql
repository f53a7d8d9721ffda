SELECT
    'shop_orders' AS table_name,
    true AS copied,
    count(*) AS row_count,
    count(DISTINCT order_id) AS distinct_keys,
    (SELECT CAST(count(*) + 2 AS INTEGER) FROM (DESCRIBE shop_orders)) AS column_count
FROM shop_orders
UNION ALL
SELECT 'sensor_readings', true, count(*), count(DISTINCT reading_id),
    (SELECT CAST(count(*) + 2 AS INTEGER) FROM (DESCRIBE sensor_readings))
FROM sensor_readings
UNION ALL
SELECT 'tracker_batches', true, count(*), count(DISTINCT batch_number),
    (SELECT CAST(count(*) + 2 AS INTEGER) FROM (DESCRIBE tracker_batches))
FROM tracker_batches
UNION ALL
SELECT 'retired_accounts', false, NULL, NULL, NULL
