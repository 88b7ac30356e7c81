-- uses: silver_lap_times, silver_pit_stops
WITH running AS (
    SELECT now.race_id, now.lap, now.driver_id, now.position, before.position AS position_before
    FROM silver_lap_times now
    JOIN silver_lap_times before
      ON before.race_id = now.race_id AND before.driver_id = now.driver_id AND before.lap = now.lap - 1
    WHERE NOT EXISTS (
        SELECT 1 FROM silver_pit_stops s
        WHERE s.race_id = now.race_id AND s.driver_id = now.driver_id AND s.lap IN (now.lap - 1, now.lap))
)
SELECT a.race_id, a.lap, a.driver_id, b.driver_id AS passed_driver_id, a.position,
       a.race_id IN (SELECT race_id FROM silver_pit_stops) AS stops_recorded
FROM running a
JOIN running b ON b.race_id = a.race_id AND b.lap = a.lap
              AND a.position_before > b.position_before AND a.position < b.position
