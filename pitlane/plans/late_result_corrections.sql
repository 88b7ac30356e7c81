WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY raceid, driverid
               ORDER BY _loaded_at NULLS LAST, resultid NULLS LAST, constructorid NULLS LAST, number NULLS LAST,
                        grid NULLS LAST, position NULLS LAST, positiontext NULLS LAST, positionorder NULLS LAST,
                        points NULLS LAST, laps NULLS LAST, time NULLS LAST, milliseconds NULLS LAST,
                        fastestlap NULLS LAST, rank NULLS LAST, fastestlaptime NULLS LAST, fastestlapspeed NULLS LAST,
                        statusid NULLS LAST, season NULLS LAST, race_round NULLS LAST, source_system NULLS LAST) AS rf,
           row_number() OVER (PARTITION BY raceid, driverid
               ORDER BY _loaded_at DESC NULLS LAST, resultid NULLS LAST, constructorid NULLS LAST, number NULLS LAST,
                        grid NULLS LAST, position NULLS LAST, positiontext NULLS LAST, positionorder NULLS LAST,
                        points NULLS LAST, laps NULLS LAST, time NULLS LAST, milliseconds NULLS LAST,
                        fastestlap NULLS LAST, rank NULLS LAST, fastestlaptime NULLS LAST, fastestlapspeed NULLS LAST,
                        statusid NULLS LAST, season NULLS LAST, race_round NULLS LAST, source_system NULLS LAST) AS rl
    FROM results
)
SELECT raceid AS race_id, driverid AS driver_id, count(DISTINCT _loaded_at) AS loads,
       min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
       max(CASE WHEN rf = 1 THEN points END) AS first_points, max(CASE WHEN rl = 1 THEN points END) AS last_points,
       max(CASE WHEN rf = 1 THEN statusid END) AS first_statusid, max(CASE WHEN rl = 1 THEN statusid END) AS last_statusid
FROM ranked
GROUP BY raceid, driverid
HAVING count(DISTINCT (resultid, raceid, driverid, constructorid, number, grid, position, positiontext, positionorder,
                       points, laps, time, milliseconds, fastestlap, rank, fastestlaptime, fastestlapspeed, statusid)) >= 2
