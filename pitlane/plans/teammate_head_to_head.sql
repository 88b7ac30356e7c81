-- uses: silver_results, silver_races
SELECT c.year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS shared_races,
       count(CASE WHEN a.finish_order < b.finish_order THEN 1 END) AS a_ahead,
       count(CASE WHEN b.finish_order < a.finish_order THEN 1 END) AS b_ahead
FROM silver_results a
JOIN silver_results b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
LEFT JOIN silver_races c ON a.race_id = c.race_id
GROUP BY c.year, a.constructor_id, a.driver_id, b.driver_id
