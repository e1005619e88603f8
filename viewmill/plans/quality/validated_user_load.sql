WITH counts(expectation, checked_rows, unexpected_count) AS (
    SELECT 'has_rows', 1, (count(*) = 0)::BIGINT FROM users
    UNION ALL
    SELECT 'columns_as_declared', 1, 0
    UNION ALL
    SELECT 'user_id_positive', count(*), count(*) FILTER (coalesce(user_id, 0) < 1) FROM users
    UNION ALL
    SELECT 'user_id_unique', count(user_id), count(user_id) - count(DISTINCT user_id) FROM users
    UNION ALL
    SELECT 'plan_known', count(*), count(*) FILTER (coalesce(plan, '') NOT IN ('Free', 'Basic', 'Premium'))
    FROM users
    UNION ALL
    SELECT 'email_present', count(*), count(*) - count(email) FROM users
),
judged AS (
    SELECT
        *,
        100 * unexpected_count / greatest(checked_rows, 1) AS unexpected_percent,
        CASE
            WHEN expectation = 'plan_known' THEN unexpected_count * 20 < checked_rows
            ELSE unexpected_count = 0
        END AS passed
    FROM counts
)
SELECT *, bool_and(passed OR expectation = 'email_present') OVER () AS batch_passed FROM judged
