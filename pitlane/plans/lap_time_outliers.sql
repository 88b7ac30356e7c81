-- uses: timed_lap_times
SELECT race_id, driver_id, lap, lap_ms, lap_ms / best AS ratio
FROM (SELECT *, min(lap_ms) OVER (PARTITION BY race_id, driver_id) AS best FROM timed_lap_times)
WHERE lap_ms > 1.5 * best
