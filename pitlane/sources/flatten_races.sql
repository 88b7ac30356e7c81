-- uses: race_records
SELECT COALESCE(rec->>'round', '') AS raceid, COALESCE(rec->>'season', '') AS year, COALESCE(rec->>'round', '') AS round,
       COALESCE(rec->'Circuit'->>'circuitId', '') AS circuitid, COALESCE(rec->>'raceName', '') AS name,
       COALESCE(rec->>'date', '') AS date, COALESCE(replace(rec->>'time', 'Z', ''), '') AS time,
       COALESCE(rec->>'url', '') AS url,
       COALESCE(replace(rec->'FirstPractice'->>'date', 'Z', ''), '') AS fp1_date,
       COALESCE(replace(rec->'FirstPractice'->>'time', 'Z', ''), '') AS fp1_time,
       COALESCE(replace(rec->'SecondPractice'->>'date', 'Z', ''), '') AS fp2_date,
       COALESCE(replace(rec->'SecondPractice'->>'time', 'Z', ''), '') AS fp2_time,
       COALESCE(replace(rec->'ThirdPractice'->>'date', 'Z', ''), '') AS fp3_date,
       COALESCE(replace(rec->'ThirdPractice'->>'time', 'Z', ''), '') AS fp3_time,
       COALESCE(replace(rec->'Qualifying'->>'date', 'Z', ''), '') AS quali_date,
       COALESCE(replace(rec->'Qualifying'->>'time', 'Z', ''), '') AS quali_time,
       COALESCE(replace(rec->'Sprint'->>'date', 'Z', ''), '') AS sprint_date,
       COALESCE(replace(rec->'Sprint'->>'time', 'Z', ''), '') AS sprint_time
FROM race_records
WHERE regexp_matches(endpoint, '^[^/]+/races$')
