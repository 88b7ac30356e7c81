-- uses: silver_lap_times
SELECT driver_id, CAST(count(*) AS DOUBLE) AS approx_laps,
       count(*) * 1.0 / (SELECT count(*) FROM silver_lap_times) AS share
FROM silver_lap_times
GROUP BY driver_id
HAVING count(*) * 1.0 / (SELECT count(*) FROM silver_lap_times) >= 0.01
