WITH flagged AS (
    SELECT *, COALESCE(json_valid(body) AND starts_with(ltrim(body), '{'), FALSE) AS valid FROM api_pages
),
guarded AS (
    SELECT *, CAST(CASE WHEN valid THEN body END AS JSON) AS doc FROM flagged
)
SELECT page_id, endpoint, page_offset, fetched_at, valid,
       CASE WHEN regexp_matches(json_extract_string(doc, '$.MRData.total'), '^[+-]?[0-9]+$')
            THEN TRY_CAST(json_extract_string(doc, '$.MRData.total') AS BIGINT) END AS total,
       list_filter(json_keys(doc, '$.MRData'), lambda k: suffix(k, 'Table'))[1] AS table_key
FROM guarded
