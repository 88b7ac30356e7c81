-- uses: fct_qualifying, fct_results, dim_races
SELECT q.driver_id, d.year, count(*) AS races,
       avg(q.qualifying_position - r.finish_order) AS avg_gain,
       max(q.qualifying_position - r.finish_order) AS best_gain,
       min(q.qualifying_position - r.finish_order) AS worst_gain
FROM fct_qualifying q
JOIN fct_results r ON q.race_id = r.race_id AND q.driver_id = r.driver_id
LEFT JOIN dim_races d ON q.race_id = d.race_id
WHERE q.qualifying_position IS NOT NULL AND r.finish_order IS NOT NULL
GROUP BY q.driver_id, d.year
