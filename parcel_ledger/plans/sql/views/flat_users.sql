SELECT
    record_id,
    TRY_CAST(regexp_extract(doc ->> '$.id', '^-?\d+$') AS BIGINT) AS user_id,
    doc ->> '$.name' AS full_name,
    doc ->> '$.username' AS username,
    doc ->> '$.email' AS email,
    doc ->> '$.address.street' AS address_street,
    doc ->> '$.address.suite' AS address_suite,
    doc ->> '$.address.city' AS address_city,
    doc ->> '$.address.zipcode' AS address_zipcode,
    CASE WHEN json_type(doc, '$.address.geo') = 'OBJECT' THEN
        coalesce(TRY_CAST(regexp_extract(doc ->> '$.address.geo.lat', '^[-+\d.eE ]+$') AS DOUBLE), 0)
    END AS geo_lat,
    CASE WHEN json_type(doc, '$.address.geo') = 'OBJECT' THEN
        coalesce(TRY_CAST(regexp_extract(doc ->> '$.address.geo.lng', '^[-+\d.eE ]+$') AS DOUBLE), 0)
    END AS geo_lng,
    doc ->> '$.company.name' AS company_name,
    doc ->> '$.company.catchPhrase' AS company_catchphrase,
    doc ->> '$.company.bs' AS company_bs,
    string_split(email, '@')[2] AS email_domain
FROM api_documents
WHERE endpoint = 'users'
