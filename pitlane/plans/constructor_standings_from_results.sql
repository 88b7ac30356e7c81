-- uses: silver_results, silver_races
WITH rr AS (
    SELECT r.constructor_id, r.points, r.finish_order, c.race_id, c.year, c.round
    FROM silver_results r JOIN silver_races c ON r.race_id = c.race_id
    WHERE c.year IS NOT NULL AND c.round IS NOT NULL AND r.constructor_id IS NOT NULL
),
after_race AS (SELECT race_id, year, round FROM silver_races WHERE year IS NOT NULL AND round IS NOT NULL),
totals AS (
    SELECT a.race_id, a.year, a.round, rr.constructor_id, sum(rr.points) AS points,
           count(CASE WHEN rr.finish_order = 1 THEN 1 END) AS wins
    FROM after_race a JOIN rr ON rr.year = a.year AND rr.round <= a.round
    GROUP BY a.race_id, a.year, a.round, rr.constructor_id
)
SELECT race_id, year, round, constructor_id, points, wins,
       CAST(row_number() OVER (PARTITION BY race_id ORDER BY points DESC NULLS LAST, wins DESC, constructor_id) AS INTEGER) AS position
FROM totals
