-- uses: race_records
WITH items AS (
    SELECT rec->>'season' AS season, rec->>'round' AS round,
           unnest(CASE json_type(rec, '$.QualifyingResults')
                       WHEN 'ARRAY' THEN json_extract(rec, '$.QualifyingResults[*]')
                       WHEN 'OBJECT' THEN [json_extract(rec, '$.QualifyingResults')]
                       ELSE []::JSON[] END) AS it
    FROM race_records
    WHERE regexp_matches(endpoint, '^[^/]+/[^/]+/qualifying$')
)
SELECT season, round, it->>'qualifyingId' AS qualifyid, it->'Driver'->>'driverId' AS driverid,
       it->'Constructor'->>'constructorId' AS constructorid, it->>'number' AS number, it->>'position' AS position,
       COALESCE(it->>'Q1', '') AS q1, COALESCE(it->>'Q2', '') AS q2, COALESCE(it->>'Q3', '') AS q3
FROM items
