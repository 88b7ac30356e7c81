-- uses: fct_lap_times, dim_races
SELECT d.year, count(*) AS rows
FROM fct_lap_times f LEFT JOIN dim_races d ON f.race_id = d.race_id
GROUP BY d.year
