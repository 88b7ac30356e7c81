SELECT raceid AS race_id, count(DISTINCT (driverid, stop)) AS stops, count(DISTINCT driverid) AS cars, max(lap) AS last_lap
FROM pit_stops
GROUP BY raceid
