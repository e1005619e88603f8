WITH versions AS (
    SELECT
        query_id,
        target_table,
        declared.fields AS fields,
        lag(query_id) OVER (PARTITION BY target_table ORDER BY started_at, query_id) AS previous_id
    FROM query_log
    WHERE target_table IS NOT NULL AND declared IS NOT NULL
),
entries AS (
    SELECT
        query_id,
        f.name AS field,
        f.type AS kind,
        coalesce(f.nullable, true) AS optional,
        list_filter(f.allowed_values, lambda v: v IS NOT NULL) AS allowed
    FROM (SELECT query_id, unnest(fields) AS f, generate_subscripts(fields, 1) AS place FROM versions)
    WHERE f.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id, f.name ORDER BY place) = 1
),
earlier AS (
    SELECT v.query_id, e.* EXCLUDE (query_id) FROM versions v JOIN entries e ON e.query_id = v.previous_id
),
changes AS (
    SELECT
        query_id,
        field,
        unnest(
            CASE
                WHEN o.optional IS NULL THEN ['added']
                WHEN n.optional IS NULL THEN ['removed']
                ELSE [
                    CASE WHEN o.kind IS DISTINCT FROM n.kind THEN 'type_changed' END,
                    CASE
                        WHEN o.optional AND NOT n.optional THEN 'now_required'
                        WHEN n.optional AND NOT o.optional THEN 'now_nullable'
                    END,
                    CASE WHEN NOT list_has_all(n.allowed, o.allowed) THEN 'values_removed' END,
                    CASE WHEN NOT list_has_all(o.allowed, n.allowed) THEN 'values_added' END
                ]
            END
        ) AS change
    FROM earlier o
    FULL JOIN entries n USING (query_id, field)
),
classified AS (
    SELECT
        query_id,
        field,
        change,
        target_table,
        change IN ('removed', 'type_changed', 'now_required', 'values_removed') AS breaking
    FROM changes
    JOIN versions USING (query_id)
    WHERE change IS NOT NULL AND previous_id IS NOT NULL
)
SELECT *, bool_or(breaking) OVER (PARTITION BY query_id) AS version_breaking FROM classified
