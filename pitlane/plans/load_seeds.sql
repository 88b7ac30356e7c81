SELECT 'finish_status' AS table_name, count(*) AS row_count FROM finish_status
UNION ALL SELECT 'team_lineage', count(*) FROM team_lineage
