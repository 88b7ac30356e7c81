SELECT statusid, count(*) AS row_count, count(DISTINCT raceid) AS race_count
FROM results
WHERE statusid IS NOT NULL AND statusid NOT IN (SELECT statusid FROM finish_status WHERE statusid IS NOT NULL)
GROUP BY statusid
