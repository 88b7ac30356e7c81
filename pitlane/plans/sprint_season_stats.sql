-- uses: silver_sprint_results, silver_races
SELECT s.driver_id, c.year, count(*) AS sprints, sum(s.points) AS sprint_points,
       count(CASE WHEN s.finish_order = 1 THEN 1 END) AS sprint_wins,
       count(CASE WHEN s.finish_order <= 3 THEN 1 END) AS sprint_podiums,
       min(s.finish_order) AS best_sprint_finish
FROM silver_sprint_results s
LEFT JOIN silver_races c ON s.race_id = c.race_id
GROUP BY s.driver_id, c.year
