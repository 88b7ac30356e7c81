-- uses: silver_results
WITH latest AS (
    SELECT * FROM constructor_results
    QUALIFY row_number() OVER (PARTITION BY constructorresultsid
        ORDER BY _loaded_at DESC, raceid NULLS LAST, constructorid NULLS LAST, points NULLS LAST, status NULLS LAST) = 1
), published AS (
    SELECT raceid AS race_id, constructorid AS constructor_id, sum(coalesce(points, 0)) AS points
    FROM latest WHERE constructorid IS NOT NULL GROUP BY ALL
), earned AS (
    SELECT race_id, constructor_id, sum(coalesce(points, 0)) AS points
    FROM silver_results WHERE constructor_id IS NOT NULL GROUP BY ALL
)
SELECT race_id, constructor_id,
       CASE WHEN p.points IS NULL THEN 'not_published' WHEN e.points IS NULL THEN 'no_result' ELSE 'different' END AS issue,
       p.points AS published_points, e.points AS earned_points, p.points - e.points AS difference
FROM published p FULL JOIN earned e USING (race_id, constructor_id)
WHERE p.points IS NULL OR e.points IS NULL OR abs(p.points - e.points) > 0.001
