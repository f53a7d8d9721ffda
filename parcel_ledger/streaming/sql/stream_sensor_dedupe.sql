SELECT DISTINCT reading_id, sensor_id, device_type, reading_value, unit, site, read_at, status, battery_level
FROM sensor_readings
