SELECT count(*) AS posts, avg(len(regexp_extract_all(doc ->> '$.body', '[^ \t\n\r\f\v]+'))) AS mean_words
FROM api_documents
WHERE endpoint = 'posts'
