-- uses: silver_circuits, silver_constructors, silver_drivers, silver_races, silver_results, silver_sprint_results, silver_qualifying, silver_lap_times, silver_pit_stops, silver_number_stints, dim_circuits, dim_constructors, dim_drivers, dim_races, fct_results, fct_qualifying, fct_lap_times, fct_pit_stops, driver_season_stats, constructor_season_stats
SELECT 'seed' AS layer, 'finish_status' AS table_name, count(*) AS row_count FROM finish_status
UNION ALL SELECT 'seed', 'team_lineage', count(*) FROM team_lineage
UNION ALL SELECT 'bronze', 'bronze_circuits', count(*) FROM circuits
UNION ALL SELECT 'bronze', 'bronze_constructors', count(*) FROM constructors
UNION ALL SELECT 'bronze', 'bronze_drivers', count(*) FROM drivers
UNION ALL SELECT 'bronze', 'bronze_races', count(*) FROM races
UNION ALL SELECT 'bronze', 'bronze_results', count(*) FROM results
UNION ALL SELECT 'bronze', 'bronze_sprint_results', count(*) FROM sprint_results
UNION ALL SELECT 'bronze', 'bronze_qualifying', count(*) FROM qualifying
UNION ALL SELECT 'bronze', 'bronze_lap_times', count(*) FROM lap_times
UNION ALL SELECT 'bronze', 'bronze_pit_stops', count(*) FROM pit_stops
UNION ALL SELECT 'silver', 'silver_circuits', count(*) FROM silver_circuits
UNION ALL SELECT 'silver', 'silver_constructors', count(*) FROM silver_constructors
UNION ALL SELECT 'silver', 'silver_drivers', count(*) FROM silver_drivers
UNION ALL SELECT 'silver', 'silver_races', count(*) FROM silver_races
UNION ALL SELECT 'silver', 'silver_results', count(*) FROM silver_results
UNION ALL SELECT 'silver', 'silver_sprint_results', count(*) FROM silver_sprint_results
UNION ALL SELECT 'silver', 'silver_qualifying', count(*) FROM silver_qualifying
UNION ALL SELECT 'silver', 'silver_lap_times', count(*) FROM silver_lap_times
UNION ALL SELECT 'silver', 'silver_pit_stops', count(*) FROM silver_pit_stops
UNION ALL SELECT 'silver', 'silver_number_stints', count(*) FROM silver_number_stints
UNION ALL SELECT 'gold', 'dim_circuits', count(*) FROM dim_circuits
UNION ALL SELECT 'gold', 'dim_constructors', count(*) FROM dim_constructors
UNION ALL SELECT 'gold', 'dim_drivers', count(*) FROM dim_drivers
UNION ALL SELECT 'gold', 'dim_races', count(*) FROM dim_races
UNION ALL SELECT 'gold', 'fct_results', count(*) FROM fct_results
UNION ALL SELECT 'gold', 'fct_qualifying', count(*) FROM fct_qualifying
UNION ALL SELECT 'gold', 'fct_lap_times', count(*) FROM fct_lap_times
UNION ALL SELECT 'gold', 'fct_pit_stops', count(*) FROM fct_pit_stops
UNION ALL SELECT 'gold', 'driver_season_stats', count(*) FROM driver_season_stats
UNION ALL SELECT 'gold', 'constructor_season_stats', count(*) FROM constructor_season_stats
