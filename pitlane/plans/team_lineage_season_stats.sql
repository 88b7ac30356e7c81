-- uses: constructor_season_stats
SELECT team_lineage_id, year, count(DISTINCT constructor_id) AS constructors, sum(total_points) AS total_points,
       CAST(sum(total_wins) AS BIGINT) AS total_wins, CAST(sum(total_podiums) AS BIGINT) AS total_podiums,
       min(best_finish) AS best_finish
FROM constructor_season_stats
WHERE year IS NOT NULL
GROUP BY team_lineage_id, year
