-- uses: silver_results, silver_races
SELECT r.driver_id, count(DISTINCT c.year) AS seasons, count(*) AS races,
       count(CASE WHEN r.finish_order = 1 THEN 1 END) AS wins,
       count(CASE WHEN r.finish_order <= 3 THEN 1 END) AS podiums,
       sum(r.points) AS points, min(r.finish_order) AS best_finish,
       min(c.year) AS first_year, max(c.year) AS last_year
FROM silver_results r
LEFT JOIN silver_races c ON r.race_id = c.race_id
GROUP BY r.driver_id
