-- uses: silver_lap_times
SELECT race_id, driver_id, max(lap) AS last_lap, first(position ORDER BY lap DESC) AS position, count(*) AS laps_seen
FROM silver_lap_times
GROUP BY race_id, driver_id
