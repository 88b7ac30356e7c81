-- uses: latest_valid_pages
WITH recs AS (
    SELECT endpoint, unnest(CASE json_type(body, '$.MRData.ConstructorTable.Constructors')
                       WHEN 'ARRAY' THEN json_extract(body, '$.MRData.ConstructorTable.Constructors[*]')
                       WHEN 'OBJECT' THEN [json_extract(body, '$.MRData.ConstructorTable.Constructors')]
                       ELSE []::JSON[] END) AS rec
    FROM latest_valid_pages WHERE regexp_matches(endpoint, '^[^/]+/constructors$')
)
SELECT string_split(endpoint, '/')[1] AS season, rec->>'constructorId' AS constructorid,
       rec->>'constructorId' AS constructorref, rec->>'name' AS name,
       COALESCE(rec->>'nationality', '') AS nationality, COALESCE(rec->>'url', '') AS url
FROM recs
