-- uses: flatten_circuits, flatten_constructors, flatten_drivers, flatten_races, flatten_results, flatten_sprint_results, flatten_qualifying, flatten_pit_stops, flatten_lap_times
WITH keys AS (
    SELECT 'driver' AS kind, driverid AS natural_key FROM flatten_drivers
    UNION ALL SELECT 'driver', driverid FROM flatten_results
    UNION ALL SELECT 'driver', driverid FROM flatten_sprint_results
    UNION ALL SELECT 'driver', driverid FROM flatten_qualifying
    UNION ALL SELECT 'driver', driverid FROM flatten_pit_stops
    UNION ALL SELECT 'driver', driverid FROM flatten_lap_times
    UNION ALL SELECT 'constructor', constructorid FROM flatten_constructors
    UNION ALL SELECT 'constructor', constructorid FROM flatten_results
    UNION ALL SELECT 'constructor', constructorid FROM flatten_sprint_results
    UNION ALL SELECT 'constructor', constructorid FROM flatten_qualifying
    UNION ALL SELECT 'circuit', circuitid FROM flatten_circuits
    UNION ALL SELECT 'circuit', circuitid FROM flatten_races
    UNION ALL SELECT 'race', CASE WHEN year <> '' AND round <> '' THEN year || '/' || round END FROM flatten_races
    UNION ALL SELECT 'race', CASE WHEN season <> '' AND round <> '' THEN season || '/' || round END FROM flatten_results
    UNION ALL SELECT 'race', CASE WHEN season <> '' AND round <> '' THEN season || '/' || round END FROM flatten_sprint_results
    UNION ALL SELECT 'race', CASE WHEN season <> '' AND round <> '' THEN season || '/' || round END FROM flatten_qualifying
    UNION ALL SELECT 'race', CASE WHEN season <> '' AND round <> '' THEN season || '/' || round END FROM flatten_pit_stops
    UNION ALL SELECT 'race', CASE WHEN season <> '' AND round <> '' THEN season || '/' || round END FROM flatten_lap_times
)
SELECT DISTINCT kind, natural_key, CAST(('0x' || substr(md5(natural_key), 1, 15)) AS BIGINT) AS id
FROM keys
WHERE natural_key IS NOT NULL AND natural_key <> ''
