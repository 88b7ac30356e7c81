-- uses: fct_results, fct_qualifying, fct_lap_times, fct_pit_stops, dim_races, dim_drivers, dim_circuits, dim_constructors
WITH facts AS (
    SELECT 'fct_results' AS fact_name, race_id, driver_id, circuit_id, constructor_id FROM fct_results
    UNION ALL SELECT 'fct_qualifying', race_id, driver_id, circuit_id, constructor_id FROM fct_qualifying
    UNION ALL SELECT 'fct_lap_times', race_id, driver_id, circuit_id, constructor_id FROM fct_lap_times
    UNION ALL SELECT 'fct_pit_stops', race_id, driver_id, circuit_id, constructor_id FROM fct_pit_stops
),
checks AS (
    SELECT fact_name, 'race_id' AS column_name, race_id AS v,
           race_id IS NOT NULL AND race_id NOT IN (SELECT race_id FROM dim_races WHERE race_id IS NOT NULL) AS orphan FROM facts
    UNION ALL SELECT fact_name, 'driver_id', driver_id,
           driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM dim_drivers WHERE driver_id IS NOT NULL) FROM facts
    UNION ALL SELECT fact_name, 'circuit_id', circuit_id,
           circuit_id IS NOT NULL AND circuit_id NOT IN (SELECT circuit_id FROM dim_circuits WHERE circuit_id IS NOT NULL) FROM facts
    UNION ALL SELECT fact_name, 'constructor_id', constructor_id,
           constructor_id IS NOT NULL AND constructor_id NOT IN (SELECT constructor_id FROM dim_constructors WHERE constructor_id IS NOT NULL) FROM facts
)
SELECT fact_name, column_name, count(CASE WHEN orphan THEN 1 END) AS orphan_rows,
       count(DISTINCT CASE WHEN orphan THEN v END) AS orphan_keys
FROM checks
GROUP BY fact_name, column_name
