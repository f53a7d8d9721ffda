SELECT
    batch_number,
    CAST(coalesce(len(batch_result.data.accepted), 0) AS INTEGER) AS accepted,
    CAST(coalesce(len(batch_result.data.rejected), 0) AS INTEGER) AS rejected,
    coalesce(
        list_sort(list_distinct([coalesce(r.error.message, 'Unknown error') FOR r IN batch_result.data.rejected])), []
    ) AS error_messages
FROM tracker_batches
