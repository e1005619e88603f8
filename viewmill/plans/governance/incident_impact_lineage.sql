WITH RECURSIVE edges AS (
    SELECT 'downstream' AS direction, source_table AS here, target_table AS there FROM query_log
    WHERE source_table IS NOT NULL AND target_table IS NOT NULL
    UNION
    SELECT 'upstream', target_table, source_table FROM query_log
    WHERE source_table IS NOT NULL AND target_table IS NOT NULL
),
reached(root_table, direction, related_table, hops) USING KEY (root_table, direction, related_table) AS (
    SELECT here, direction, there, 1 FROM edges
    WHERE here IN (SELECT target_table FROM query_log WHERE incident IS NOT NULL)
    UNION ALL
    SELECT DISTINCT r.root_table, r.direction, e.there, r.hops + 1
    FROM reached r
    JOIN edges e ON e.here = r.related_table AND e.direction = r.direction
    WHERE NOT EXISTS (
        SELECT 1
        FROM recurring.reached k
        WHERE k.root_table = r.root_table AND k.direction = r.direction AND k.related_table = e.there
    )
)
SELECT * FROM reached
