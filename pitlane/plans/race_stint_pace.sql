-- uses: timed_lap_times, silver_pit_stops
WITH in_laps AS (
    SELECT DISTINCT race_id, driver_id, lap FROM silver_pit_stops WHERE lap IS NOT NULL
), laps AS (
    SELECT l.race_id, l.driver_id, l.lap,
           CAST(1 + (SELECT count(*) FROM in_laps s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap) AS INTEGER) AS stint,
           CASE WHEN NOT EXISTS (SELECT 1 FROM in_laps s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap = l.lap)
                THEN l.lap_ms END AS ms
    FROM timed_lap_times l
)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       min(ms) AS best_ms, avg(ms) AS mean_ms,
       CASE WHEN count(ms) > 1 THEN regr_slope(ms, lap) END AS fade_ms_per_lap
FROM laps
GROUP BY race_id, driver_id, stint
