-- uses: silver_pit_stops, silver_results
SELECT p.race_id, r.constructor_id, count(*) AS stops, count(DISTINCT p.driver_id) AS cars,
       CAST(sum(p.milliseconds) AS BIGINT) AS total_ms, avg(p.milliseconds) AS mean_ms,
       min(p.milliseconds) AS fastest_ms
FROM silver_pit_stops p
LEFT JOIN silver_results r ON p.race_id = r.race_id AND p.driver_id = r.driver_id
GROUP BY p.race_id, r.constructor_id
