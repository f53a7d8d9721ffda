SELECT
    record_id,
    TRY_CAST(regexp_extract(doc ->> '$.id', '^-?\d+$') AS BIGINT) AS post_id,
    TRY_CAST(regexp_extract(doc ->> '$.userId', '^-?\d+$') AS BIGINT) AS user_id,
    doc ->> '$.title' AS title,
    CAST(len(regexp_extract_all(doc ->> '$.body', '[^ \t\n\r\f\v]+')) AS INTEGER) AS word_count,
    CAST(length(title) AS INTEGER) AS title_length
FROM api_documents
WHERE endpoint = 'posts'
