-- uses: race_records
WITH items AS (
    SELECT rec->>'season' AS season, rec->>'round' AS round,
           unnest(CASE json_type(rec, '$.PitStops')
                       WHEN 'ARRAY' THEN json_extract(rec, '$.PitStops[*]')
                       WHEN 'OBJECT' THEN [json_extract(rec, '$.PitStops')]
                       ELSE []::JSON[] END) AS it
    FROM race_records
    WHERE regexp_matches(endpoint, '^[^/]+/[^/]+/pitstops$')
)
SELECT season, round, it->>'driverId' AS driverid, it->>'stop' AS stop, it->>'lap' AS lap,
       COALESCE(it->>'time', '') AS time, COALESCE(it->>'duration', '') AS duration,
       it->>'milliseconds' AS milliseconds
FROM items
