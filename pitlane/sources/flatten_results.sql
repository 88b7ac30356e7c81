-- uses: race_records
WITH items AS (
    SELECT rec->>'season' AS season, rec->>'round' AS round,
           unnest(CASE json_type(rec->'Results')
                       WHEN 'ARRAY' THEN json_extract(rec->'Results', '$[*]')
                       WHEN 'OBJECT' THEN [rec->'Results']
                       ELSE []::JSON[] END) AS it
    FROM race_records
    WHERE regexp_matches(endpoint, '^[^/]+/[^/]+/results$')
)
SELECT season, round, it->>'resultId' AS resultid, it->'Driver'->>'driverId' AS driverid,
       it->'Constructor'->>'constructorId' AS constructorid, COALESCE(it->>'number', '') AS number,
       it->>'grid' AS grid, COALESCE(it->>'position', '') AS position,
       COALESCE(it->>'positionText', '') AS positiontext, it->>'position' AS positionorder,
       it->>'points' AS points, it->>'laps' AS laps,
       COALESCE(it->>'time', it->'Time'->>'time', '') AS time,
       COALESCE(it->'Time'->>'millis', '') AS milliseconds,
       COALESCE(it->'FastestLap'->>'lap', '') AS fastestlap, COALESCE(it->'FastestLap'->>'rank', '') AS rank,
       COALESCE(it->'FastestLap'->'Time'->>'time', '') AS fastestlaptime,
       COALESCE(it->'FastestLap'->'AverageSpeed'->>'speed', '') AS fastestlapspeed,
       it->>'statusId' AS statusid
FROM items
