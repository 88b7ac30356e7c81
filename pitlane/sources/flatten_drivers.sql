-- uses: latest_valid_pages
WITH recs AS (
    SELECT endpoint, unnest(CASE json_type(body, '$.MRData.DriverTable.Drivers')
                       WHEN 'ARRAY' THEN json_extract(body, '$.MRData.DriverTable.Drivers[*]')
                       WHEN 'OBJECT' THEN [json_extract(body, '$.MRData.DriverTable.Drivers')]
                       ELSE []::JSON[] END) AS rec
    FROM latest_valid_pages WHERE regexp_matches(endpoint, '^[^/]+/drivers$')
)
SELECT string_split(endpoint, '/')[1] AS season, COALESCE(rec->>'driverId', '') AS driverid,
       COALESCE(rec->>'driverId', '') AS driverref, COALESCE(rec->>'number', '') AS number,
       COALESCE(rec->>'code', '') AS code, COALESCE(rec->>'givenName', '') AS forename,
       COALESCE(rec->>'familyName', '') AS surname, COALESCE(rec->>'dateOfBirth', '') AS dob,
       COALESCE(rec->>'nationality', '') AS nationality, COALESCE(rec->>'url', '') AS url
FROM recs
