-- uses: race_records
WITH laps AS (
    SELECT rec->>'season' AS season, rec->>'round' AS round,
           unnest(CASE json_type(rec, '$.Laps')
                       WHEN 'ARRAY' THEN json_extract(rec, '$.Laps[*]')
                       WHEN 'OBJECT' THEN [json_extract(rec, '$.Laps')]
                       ELSE []::JSON[] END) AS lp
    FROM race_records
    WHERE regexp_matches(endpoint, '^[^/]+/[^/]+/laps$')
),
timings AS (
    SELECT season, round, lp->>'number' AS lap_number,
           unnest(CASE json_type(lp, '$.Timings')
                       WHEN 'ARRAY' THEN json_extract(lp, '$.Timings[*]')
                       WHEN 'OBJECT' THEN [json_extract(lp, '$.Timings')]
                       ELSE []::JSON[] END) AS t
    FROM laps
)
SELECT season, round, t->>'driverId' AS driverid, COALESCE(t->>'lap', lap_number) AS lap,
       t->>'position' AS position, COALESCE(t->>'time', '') AS time, CAST(NULL AS INTEGER) AS milliseconds
FROM timings
