-- uses: timed_lap_times, silver_pit_stops
WITH field AS (
    SELECT race_id, lap, median(CAST(round(lap_ms) AS BIGINT)) AS field_ms
    FROM timed_lap_times WHERE lap_ms IS NOT NULL GROUP BY race_id, lap
), normal AS (
    SELECT race_id, median(field_ms) AS normal_ms FROM field GROUP BY race_id
), slow AS (
    SELECT f.race_id, f.lap, f.field_ms, n.normal_ms
    FROM field f JOIN normal n ON n.race_id = f.race_id AND 100 * f.field_ms > 107 * n.normal_ms
), starts AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM slow b WHERE b.race_id = a.race_id AND b.lap = a.lap - 1) AS opens FROM slow a
), numbered AS (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY race_id ORDER BY lap) AS period FROM starts
), periods AS (
    SELECT race_id, period, min(lap) AS first_lap, max(lap) AS last_lap, avg(field_ms) / min(normal_ms) AS slowdown
    FROM numbered GROUP BY race_id, period
)
SELECT p.race_id, CAST(p.period AS INTEGER) AS period, p.first_lap, p.last_lap, p.slowdown, count(s.race_id) AS stops
FROM periods p
LEFT JOIN silver_pit_stops s ON s.race_id = p.race_id AND s.lap BETWEEN p.first_lap AND p.last_lap
GROUP BY ALL
