-- uses: latest_valid_pages
WITH recs AS (
    SELECT unnest(CASE json_type(body, '$.MRData.CircuitTable.Circuits')
                       WHEN 'ARRAY' THEN json_extract(body, '$.MRData.CircuitTable.Circuits[*]')
                       WHEN 'OBJECT' THEN [json_extract(body, '$.MRData.CircuitTable.Circuits')]
                       ELSE []::JSON[] END) AS rec
    FROM latest_valid_pages WHERE endpoint = 'circuits'
)
SELECT rec->>'circuitId' AS circuitid, rec->>'circuitId' AS circuitref, rec->>'circuitName' AS name,
       COALESCE(rec->'Location'->>'locality', '') AS location, COALESCE(rec->'Location'->>'country', '') AS country,
       TRY_CAST(COALESCE(NULLIF(rec->'Location'->>'lat', ''), '0') AS DOUBLE) AS lat,
       TRY_CAST(COALESCE(NULLIF(rec->'Location'->>'long', ''), '0') AS DOUBLE) AS lng,
       TRY_CAST(COALESCE(NULLIF(rec->'Location'->>'alt', ''), '0') AS INTEGER) AS alt,
       COALESCE(rec->>'url', '') AS url
FROM recs
