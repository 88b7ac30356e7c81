-- uses: dim_constructors_all_eras, fct_results, dim_races
WITH stats AS (
    SELECT f.constructor_id, f.race_id, d.year,
           count(DISTINCT f.race_id) AS total_races, sum(f.points) AS total_points,
           count(CASE WHEN f.finish_order = 1 THEN 1 END) AS total_wins,
           count(CASE WHEN f.finish_order <= 3 THEN 1 END) AS total_podiums,
           count(CASE WHEN f.finish_status = 'Finished' THEN 1 END) * 1.0 / count(*) AS finish_rate,
           min(f.finish_order) AS best_finish
    FROM fct_results f
    LEFT JOIN dim_races d ON f.race_id = d.race_id
    WHERE f.constructor_id IS NOT NULL
    GROUP BY f.constructor_id, f.race_id, d.year
)
SELECT c.constructor_id, c.constructor_name, c.team_lineage_id, c.constructor_nationality, s.race_id, s.year,
       s.total_races, s.total_points, s.total_wins, s.total_podiums, s.finish_rate, s.best_finish
FROM dim_constructors_all_eras c
LEFT JOIN stats s ON c.constructor_id = s.constructor_id
