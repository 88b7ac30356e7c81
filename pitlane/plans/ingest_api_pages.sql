-- uses: flatten_circuits, flatten_constructors, flatten_drivers, flatten_races, flatten_results, flatten_sprint_results, flatten_qualifying, flatten_pit_stops, flatten_lap_times
SELECT 'circuits' AS dataset, '' AS season, 0 AS race_round, count(*) AS row_count FROM flatten_circuits HAVING count(*) > 0
UNION ALL SELECT 'constructors', season, 0, count(*) FROM flatten_constructors GROUP BY season
UNION ALL SELECT 'drivers', season, 0, count(*) FROM flatten_drivers GROUP BY season
UNION ALL SELECT 'races', year, 0, count(*) FROM flatten_races GROUP BY year
UNION ALL SELECT 'results', season, CAST(round AS INTEGER), count(*) FROM flatten_results GROUP BY season, round
UNION ALL SELECT 'sprint_results', season, CAST(round AS INTEGER), count(*) FROM flatten_sprint_results GROUP BY season, round
UNION ALL SELECT 'qualifying', season, CAST(round AS INTEGER), count(*) FROM flatten_qualifying GROUP BY season, round
UNION ALL SELECT 'pit_stops', season, CAST(round AS INTEGER), count(*) FROM flatten_pit_stops GROUP BY season, round
UNION ALL SELECT 'lap_times', season, CAST(round AS INTEGER), count(*) FROM flatten_lap_times GROUP BY season, round
