-- uses: driver_season_stats, constructor_season_stats
WITH v AS (
    SELECT 'driver_season_stats' AS table_name, 'total_races' AS column_name, 'error' AS severity,
           (SELECT count(*) FROM driver_season_stats WHERE total_races < 1) AS failing_rows
    UNION ALL SELECT 'driver_season_stats', 'avg_start_position', 'error', (SELECT count(*) FROM driver_season_stats WHERE avg_start_position < 1)
    UNION ALL SELECT 'driver_season_stats', 'avg_finish_order', 'error', (SELECT count(*) FROM driver_season_stats WHERE avg_finish_order < 1)
    UNION ALL SELECT 'driver_season_stats', 'avg_qualifying_position', 'error', (SELECT count(*) FROM driver_season_stats WHERE avg_qualifying_position < 1)
    UNION ALL SELECT 'driver_season_stats', 'total_points', 'error', (SELECT count(*) FROM driver_season_stats WHERE total_points < 0)
    UNION ALL SELECT 'driver_season_stats', 'avg_points', 'error', (SELECT count(*) FROM driver_season_stats WHERE avg_points < 0)
    UNION ALL SELECT 'driver_season_stats', 'total_podiums', 'error', (SELECT count(*) FROM driver_season_stats WHERE total_podiums < 0 OR total_podiums > total_races)
    UNION ALL SELECT 'driver_season_stats', 'total_p1_starts', 'error', (SELECT count(*) FROM driver_season_stats WHERE total_p1_starts < 0 OR total_p1_starts > total_races)
    UNION ALL SELECT 'driver_season_stats', 'total_q3_appearances', 'error', (SELECT count(*) FROM driver_season_stats WHERE total_q3_appearances < 0 OR total_q3_appearances > total_races)
    UNION ALL SELECT 'driver_season_stats', 'finish_rate', 'error', (SELECT count(*) FROM driver_season_stats WHERE finish_rate < 0 OR finish_rate > 1)
    UNION ALL SELECT 'constructor_season_stats', 'total_races', 'warn', (SELECT count(*) FROM constructor_season_stats WHERE total_races < 1)
    UNION ALL SELECT 'constructor_season_stats', 'total_points', 'warn', (SELECT count(*) FROM constructor_season_stats WHERE total_points < 0)
    UNION ALL SELECT 'constructor_season_stats', 'total_wins', 'warn', (SELECT count(*) FROM constructor_season_stats WHERE total_wins < 0 OR total_wins > total_races)
    UNION ALL SELECT 'constructor_season_stats', 'total_podiums', 'warn', (SELECT count(*) FROM constructor_season_stats WHERE total_podiums < 0 OR total_podiums > total_races)
    UNION ALL SELECT 'constructor_season_stats', 'finish_rate', 'warn', (SELECT count(*) FROM constructor_season_stats WHERE finish_rate < 0 OR finish_rate > 1)
    UNION ALL SELECT 'constructor_season_stats', 'best_finish', 'warn', (SELECT count(*) FROM constructor_season_stats WHERE best_finish < 1)
)
SELECT table_name, column_name, severity, failing_rows,
       CASE WHEN failing_rows = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM v
