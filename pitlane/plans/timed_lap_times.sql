-- uses: silver_lap_times
SELECT *,
       COALESCE(CAST(milliseconds AS DOUBLE),
                CASE WHEN time_display LIKE '%:%'
                     THEN TRY_CAST(split_part(time_display, ':', 1) AS DOUBLE) * 60000.0
                        + TRY_CAST(split_part(time_display, ':', 2) AS DOUBLE) * 1000.0 END) AS lap_ms
FROM silver_lap_times
