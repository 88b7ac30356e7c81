-- uses: silver_lap_times
WITH cum AS (
    SELECT race_id, driver_id, lap,
           CASE WHEN count(*) OVER w = count(milliseconds) OVER w
                THEN CAST(sum(milliseconds) OVER w AS BIGINT) END AS cumulative_ms
    FROM silver_lap_times
    WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT race_id, driver_id, lap, cumulative_ms,
       cumulative_ms - min(cumulative_ms) OVER (PARTITION BY race_id, lap) AS gap_ms
FROM cum
