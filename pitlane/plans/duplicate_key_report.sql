-- uses: dim_circuits, dim_constructors, dim_drivers, dim_races, fct_results, fct_qualifying, fct_lap_times, fct_pit_stops, driver_season_stats, constructor_season_stats
WITH dup AS (
    SELECT 'dim_circuits' AS table_name, 'circuit_id' AS key_columns, count(*) AS n FROM dim_circuits WHERE circuit_id IS NOT NULL GROUP BY circuit_id
    UNION ALL SELECT 'dim_constructors', 'constructor_id', count(*) FROM dim_constructors WHERE constructor_id IS NOT NULL GROUP BY constructor_id
    UNION ALL SELECT 'dim_drivers', 'driver_id', count(*) FROM dim_drivers WHERE driver_id IS NOT NULL GROUP BY driver_id
    UNION ALL SELECT 'dim_races', 'race_id', count(*) FROM dim_races WHERE race_id IS NOT NULL GROUP BY race_id
    UNION ALL SELECT 'fct_results', 'result_id', count(*) FROM fct_results WHERE result_id IS NOT NULL GROUP BY result_id
    UNION ALL SELECT 'fct_qualifying', 'qualify_id', count(*) FROM fct_qualifying WHERE qualify_id IS NOT NULL GROUP BY qualify_id
    UNION ALL SELECT 'fct_lap_times', 'race_id,driver_id,lap', count(*) FROM fct_lap_times GROUP BY race_id, driver_id, lap
    UNION ALL SELECT 'fct_pit_stops', 'race_id,driver_id,stop', count(*) FROM fct_pit_stops GROUP BY race_id, driver_id, stop
    UNION ALL SELECT 'driver_season_stats', 'driver_id,year', count(*) FROM driver_season_stats GROUP BY driver_id, year
    UNION ALL SELECT 'constructor_season_stats', 'constructor_id,year', count(*) FROM constructor_season_stats GROUP BY constructor_id, year
),
names AS (
    SELECT * FROM (VALUES ('dim_circuits', 'circuit_id'), ('dim_constructors', 'constructor_id'),
        ('dim_drivers', 'driver_id'), ('dim_races', 'race_id'), ('fct_results', 'result_id'),
        ('fct_qualifying', 'qualify_id'), ('fct_lap_times', 'race_id,driver_id,lap'),
        ('fct_pit_stops', 'race_id,driver_id,stop'), ('driver_season_stats', 'driver_id,year'),
        ('constructor_season_stats', 'constructor_id,year')) AS t(table_name, key_columns)
)
SELECT n.table_name, n.key_columns, count(d.n) AS duplicate_keys, CAST(COALESCE(sum(d.n - 1), 0) AS BIGINT) AS excess_rows
FROM names n LEFT JOIN dup d ON d.table_name = n.table_name AND d.n > 1
GROUP BY n.table_name, n.key_columns
