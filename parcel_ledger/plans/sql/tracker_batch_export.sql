SELECT
    batch_number,
    'accepted' AS verdict,
    CAST(place AS INTEGER) AS item_no,
    item.number AS tracking_number,
    coalesce(item.track_info.latest_status.status, 'Unknown') AS detail
FROM tracker_batches, unnest(batch_result.data.accepted) WITH ORDINALITY items (item, place)
UNION ALL
SELECT batch_number, 'rejected', CAST(place AS INTEGER), item.number, coalesce(item.error.message, 'Unknown error')
FROM tracker_batches, unnest(batch_result.data.rejected) WITH ORDINALITY items (item, place)
