SELECT 'bronze_circuits' AS table_name, count(*) AS row_count FROM circuits
UNION ALL SELECT 'bronze_constructors', count(*) FROM constructors
UNION ALL SELECT 'bronze_drivers', count(*) FROM drivers
UNION ALL SELECT 'bronze_races', count(*) FROM races
UNION ALL SELECT 'bronze_results', count(*) FROM results
UNION ALL SELECT 'bronze_sprint_results', count(*) FROM sprint_results
UNION ALL SELECT 'bronze_qualifying', count(*) FROM qualifying
UNION ALL SELECT 'bronze_lap_times', count(*) FROM lap_times
UNION ALL SELECT 'bronze_pit_stops', count(*) FROM pit_stops
