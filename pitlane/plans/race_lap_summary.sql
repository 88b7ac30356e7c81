-- uses: timed_lap_times
SELECT race_id, driver_id, count(*) AS laps, count(lap_ms) AS timed_laps, min(lap_ms) AS best_lap_ms,
       avg(lap_ms) AS mean_lap_ms,
       min(CASE WHEN lap_ms = best THEN lap END) AS best_lap,
       first(position ORDER BY lap DESC) AS final_position
FROM (SELECT *, min(lap_ms) OVER (PARTITION BY race_id, driver_id) AS best FROM timed_lap_times)
GROUP BY race_id, driver_id
