-- uses: timed_lap_times
WITH timed AS (
    SELECT race_id, driver_id, CAST(round(lap_ms) AS BIGINT) AS ms FROM timed_lap_times WHERE lap_ms IS NOT NULL
), fastest AS (
    SELECT race_id, driver_id, min(ms) AS best, count(*) AS timed_laps FROM timed GROUP BY race_id, driver_id
)
SELECT f.race_id, f.driver_id, f.timed_laps, count(*) AS kept_laps, avg(t.ms) AS mean_ms, stddev_samp(t.ms) AS stddev_ms
FROM fastest f JOIN timed t ON t.race_id = f.race_id AND t.driver_id = f.driver_id AND 100 * t.ms <= 107 * f.best
GROUP BY f.race_id, f.driver_id, f.timed_laps
