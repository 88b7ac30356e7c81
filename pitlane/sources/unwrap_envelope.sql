WITH p AS (
    SELECT page_id, endpoint, body, string_split(endpoint, '/')[-1] AS seg,
           COALESCE(json_keys(body, '$.MRData'), []) AS keys
    FROM api_pages
    WHERE json_valid(body) AND starts_with(ltrim(body), '{')
),
c AS (
    SELECT *,
           CASE WHEN seg = 'circuits' THEN 'CircuitTable' WHEN seg = 'constructors' THEN 'ConstructorTable'
                WHEN seg = 'drivers' THEN 'DriverTable'
                WHEN seg IN ('races', 'results', 'sprint', 'qualifying', 'pitstops', 'laps') THEN 'RaceTable'
                ELSE list_filter(keys, lambda k: suffix(k, 'Table'))[1] END AS t0,
           CASE WHEN seg = 'circuits' THEN 'Circuits' WHEN seg = 'constructors' THEN 'Constructors'
                WHEN seg = 'drivers' THEN 'Drivers'
                WHEN seg IN ('races', 'results', 'sprint', 'qualifying', 'pitstops', 'laps') THEN 'Races'
                ELSE CASE WHEN suffix(regexp_replace(list_filter(keys, lambda k: suffix(k, 'Table'))[1], 'Table$', ''), 's')
                          THEN regexp_replace(list_filter(keys, lambda k: suffix(k, 'Table'))[1], 'Table$', '')
                          ELSE regexp_replace(list_filter(keys, lambda k: suffix(k, 'Table'))[1], 'Table$', '') || 's' END
           END AS l0
    FROM p
),
f AS (
    SELECT *,
           CASE WHEN list_contains(keys, t0) THEN t0 WHEN list_contains(keys, 'CircuitTable') THEN 'CircuitTable'
                WHEN list_contains(keys, 'ConstructorTable') THEN 'ConstructorTable'
                WHEN list_contains(keys, 'DriverTable') THEN 'DriverTable'
                WHEN list_contains(keys, 'RaceTable') THEN 'RaceTable' END AS t,
           CASE WHEN list_contains(keys, t0) THEN l0 WHEN list_contains(keys, 'CircuitTable') THEN 'Circuits'
                WHEN list_contains(keys, 'ConstructorTable') THEN 'Constructors'
                WHEN list_contains(keys, 'DriverTable') THEN 'Drivers'
                WHEN list_contains(keys, 'RaceTable') THEN 'Races' END AS l
    FROM c
)
SELECT page_id, endpoint, CASE WHEN t IS NOT NULL THEN t || '.' || l END AS list_name,
       CAST(CASE json_type(json_extract(body, '$.MRData.' || t || '.' || l))
                 WHEN 'ARRAY' THEN json_array_length(json_extract(body, '$.MRData.' || t || '.' || l))
                 WHEN 'OBJECT' THEN 1 ELSE 0 END AS BIGINT) AS record_count
FROM f
