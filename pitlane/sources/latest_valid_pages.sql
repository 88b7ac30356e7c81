SELECT *
FROM api_pages
WHERE json_valid(body) AND starts_with(ltrim(body), '{')
QUALIFY row_number() OVER (PARTITION BY endpoint, page_offset ORDER BY fetched_at DESC NULLS LAST, page_id DESC) = 1
