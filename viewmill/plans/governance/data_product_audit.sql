WITH latest AS (
    SELECT
        target_table,
        coalesce(declared.owner_contact, '') = '' AS missing_owner,
        len(
            list_filter(coalesce(declared.fields, []), lambda f: starts_with(f.note, 'primary key'))
        )::INTEGER AS primary_keys,
        len(
            list_filter(
                coalesce(declared.fields, []),
                lambda f: f.type = 'TIMESTAMP' AND NOT contains(coalesce(f.note, ''), 'UTC')
            )
        )::INTEGER AS undocumented_timestamps,
        coalesce(declared.sla_freshness_minutes, 0)::DOUBLE AS deadline,
        (
            SELECT date_diff('microsecond', max(started_at), TIMESTAMP '2025-07-01') / 60e6
            FROM query_log w
            WHERE w.target_table = q.target_table
        ) AS elapsed_minutes
    FROM query_log q
    WHERE target_table IS NOT NULL AND declared IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target_table ORDER BY started_at DESC, query_id DESC) = 1
)
SELECT
    target_table,
    missing_owner,
    primary_keys,
    undocumented_timestamps,
    deadline <= 0 AS missing_sla,
    NOT missing_owner AND deadline > 0 AND primary_keys = 1 AND undocumented_timestamps = 0 AS compliant,
    elapsed_minutes,
    CASE
        WHEN deadline <= 0 THEN 'unknown'
        WHEN elapsed_minutes <= deadline THEN 'ok'
        WHEN elapsed_minutes <= 2 * deadline THEN 'late'
        ELSE 'critical'
    END AS freshness
FROM latest
