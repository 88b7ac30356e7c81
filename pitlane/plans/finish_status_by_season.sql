-- uses: fct_results, dim_races
SELECT year, finish_status, results, results * 1.0 / sum(results) OVER (PARTITION BY year) AS share
FROM (
    SELECT d.year, f.finish_status, count(*) AS results
    FROM fct_results f LEFT JOIN dim_races d ON f.race_id = d.race_id
    GROUP BY d.year, f.finish_status
)
