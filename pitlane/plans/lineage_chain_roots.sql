WITH RECURSIVE links AS (
    SELECT team_lineage_id, min(predecessor_lineage_id) AS pred FROM team_lineage GROUP BY team_lineage_id
),
walk(start_id, cur, depth, dangling, done) AS (
    SELECT team_lineage_id, team_lineage_id, 0, FALSE, pred IS NULL FROM links
    UNION ALL
    SELECT w.start_id, l0.pred, w.depth + 1, nxt.team_lineage_id IS NULL,
           nxt.team_lineage_id IS NULL OR nxt.pred IS NULL
    FROM walk w
    JOIN links l0 ON l0.team_lineage_id = w.cur
    LEFT JOIN links nxt ON nxt.team_lineage_id = l0.pred
    WHERE NOT w.done AND w.depth < (SELECT count(*) FROM links)
)
SELECT l.team_lineage_id, f.cur AS root_lineage_id, CAST(f.depth AS INTEGER) AS depth, COALESCE(f.dangling, FALSE) AS dangling
FROM links l
LEFT JOIN (SELECT * FROM walk WHERE done) f ON f.start_id = l.team_lineage_id
