-- uses: latest_valid_pages
SELECT endpoint, page_offset, string_split(endpoint, '/')[-1] AS kind,
       unnest(CASE json_type(body, '$.MRData.RaceTable.Races')
                   WHEN 'ARRAY' THEN json_extract(body, '$.MRData.RaceTable.Races[*]')
                   WHEN 'OBJECT' THEN [json_extract(body, '$.MRData.RaceTable.Races')]
                   ELSE []::JSON[] END) AS rec
FROM latest_valid_pages
WHERE regexp_matches(endpoint, '^[^/]+/([^/]+/)?(races|results|sprint|qualifying|pitstops|laps)$')
