-- uses: silver_pit_stops, silver_results, silver_races
WITH field AS (
    SELECT race_id, median(milliseconds) AS middle FROM silver_pit_stops WHERE milliseconds IS NOT NULL GROUP BY race_id
)
SELECT r.constructor_id, y.year, count(*) AS stops, avg(p.milliseconds - f.middle) AS mean_delta_ms,
       min(p.milliseconds - f.middle) AS best_delta_ms
FROM silver_pit_stops p
JOIN field f ON f.race_id = p.race_id
LEFT JOIN silver_results r ON r.race_id = p.race_id AND r.driver_id = p.driver_id
LEFT JOIN silver_races y ON y.race_id = p.race_id
WHERE p.milliseconds IS NOT NULL
GROUP BY r.constructor_id, y.year
