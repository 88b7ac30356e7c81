-- uses: silver_lap_times
SELECT race_id, driver_id,
       count(CASE WHEN position < prev THEN 1 END) AS places_gained,
       count(CASE WHEN position > prev THEN 1 END) AS places_lost,
       first(position ORDER BY lap) AS first_position, first(position ORDER BY lap DESC) AS last_position,
       first(position ORDER BY lap) - first(position ORDER BY lap DESC) AS net_gain
FROM (SELECT *, lag(position) OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS prev FROM silver_lap_times)
GROUP BY race_id, driver_id
