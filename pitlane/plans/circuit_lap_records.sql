-- uses: timed_lap_times, silver_races
SELECT circuit_id, lap_ms AS best_lap_ms, driver_id, race_id, year, lap
FROM (
    SELECT c.circuit_id, l.lap_ms, l.driver_id, l.race_id, c.year, c.round, l.lap
    FROM timed_lap_times l
    JOIN silver_races c ON l.race_id = c.race_id
    WHERE l.lap_ms IS NOT NULL AND c.circuit_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY circuit_id ORDER BY lap_ms, year, round, driver_id, lap, race_id) = 1
