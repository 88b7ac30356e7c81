-- uses: read_pages, unwrap_envelope, latest_valid_pages, race_records, flatten_races
WITH needed AS (
    SELECT endpoint FROM api_pages
    UNION SELECT 'circuits'
    UNION SELECT regexp_extract(endpoint, '^([0-9]+)/', 1) || '/' || kind
          FROM api_pages, (VALUES ('drivers'), ('constructors'), ('races')) k(kind) WHERE regexp_matches(endpoint, '^[0-9]+/')
    UNION SELECT year || '/' || round || '/' || kind
          FROM flatten_races, (VALUES ('results'), ('sprint'), ('qualifying'), ('pitstops'), ('laps')) k(kind)
          WHERE round <> '' AND year <> ''
            AND NOT COALESCE(TRY_CAST(date AS DATE) > (SELECT CAST(max(fetched_at) AS DATE) FROM api_pages), FALSE)
), race_items AS (
    SELECT endpoint, kind, CASE kind
               WHEN 'results' THEN rec->'Results'
               WHEN 'sprint' THEN CASE WHEN list_contains(json_keys(rec), 'SprintResults') THEN rec->'SprintResults' ELSE rec->'Results' END
               WHEN 'qualifying' THEN rec->'QualifyingResults' WHEN 'pitstops' THEN rec->'PitStops' WHEN 'laps' THEN rec->'Laps' END AS items
    FROM race_records WHERE regexp_matches(endpoint, '^[^/]+/[^/]+/(results|sprint|qualifying|pitstops|laps)$')
), items AS (
    SELECT endpoint, kind, unnest(CASE json_type(items) WHEN 'ARRAY' THEN json_extract(items, '$[*]') WHEN 'OBJECT' THEN [items] ELSE []::JSON[] END) AS item
    FROM race_items
), landed AS (
    SELECT endpoint, sum(CASE WHEN kind <> 'laps' THEN 1
                              ELSE CASE json_type(item, '$.Timings') WHEN 'ARRAY' THEN json_array_length(item, '$.Timings') WHEN 'OBJECT' THEN 1 ELSE 0 END END) AS n
    FROM items GROUP BY endpoint
), listed AS (
    SELECT l.endpoint, sum(u.record_count) AS n, max(r.total) AS total
    FROM latest_valid_pages l JOIN unwrap_envelope u ON u.page_id = l.page_id JOIN read_pages r ON r.page_id = l.page_id
    GROUP BY l.endpoint
), offsets AS (
    SELECT endpoint, page_offset, bool_or(valid) AS readable FROM read_pages GROUP BY endpoint, page_offset
), judged AS (
    SELECT n.endpoint, l.total, (SELECT bool_and(readable) FROM offsets o WHERE o.endpoint = n.endpoint) AS readable,
           CAST(COALESCE(CASE WHEN regexp_matches(n.endpoint, '^[^/]+/[^/]+/(results|sprint|qualifying|pitstops|laps)$') THEN d.n ELSE l.n END, 0) AS BIGINT) AS received
    FROM needed n LEFT JOIN listed l ON l.endpoint = n.endpoint LEFT JOIN landed d ON d.endpoint = n.endpoint
)
SELECT endpoint, CASE WHEN readable IS NULL THEN 'missing' WHEN NOT readable THEN 'broken' ELSE 'incomplete' END AS reason, received, total
FROM judged WHERE readable IS NULL OR NOT readable OR received < total
