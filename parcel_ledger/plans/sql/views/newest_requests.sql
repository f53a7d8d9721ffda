SELECT * FROM keyed_requests
WHERE file_name GLOB 'label_only_tracking_range_*.csv'
QUALIFY rank() OVER (ORDER BY file_modified_at DESC, file_name DESC) = 1
