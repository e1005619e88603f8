WITH RECURSIVE edges AS (
    SELECT DISTINCT source_table, target_table
    FROM query_log
    WHERE source_table IS NOT NULL AND target_table IS NOT NULL
),
reached(upstream_table, downstream_table, hops) USING KEY (upstream_table, downstream_table) AS (
    SELECT source_table, target_table, 1 FROM edges
    UNION ALL
    SELECT DISTINCT r.upstream_table, e.target_table, r.hops + 1
    FROM reached r
    JOIN edges e ON e.source_table = r.downstream_table
    WHERE NOT EXISTS (
        SELECT 1
        FROM recurring.reached k
        WHERE k.upstream_table = r.upstream_table AND k.downstream_table = e.target_table
    )
)
SELECT * FROM reached
