WITH active AS (
    SELECT * FROM users WHERE NOT churned
),
viewing AS (
    SELECT
        count(DISTINCT user_id) AS viewers,
        sum(watch_minutes) AS minutes,
        nullif(count(watch_minutes), 0) AS timed,
        count(*) FILTER (completed) AS finished,
        nullif(count(*), 0) AS sessions
    FROM watch_events
)
SELECT
    'Subscriber Health' AS metric_group,
    'Active ' || wanted AS metric,
    (SELECT count(*) FROM active WHERE plan = wanted)::VARCHAR AS value
FROM (VALUES ('Premium'), ('Basic'), ('Free')) plans(wanted)
UNION ALL
SELECT
    'Revenue',
    'Monthly MRR (S$)',
    coalesce(sum(CASE plan WHEN 'Premium' THEN 12.90 WHEN 'Basic' THEN 8.90 END), 0)::DECIMAL(18, 2)::VARCHAR
FROM active
UNION ALL
SELECT 'Engagement', 'Active Viewers', viewers::VARCHAR FROM viewing
UNION ALL
SELECT
    'Engagement',
    'Avg Session (min)',
    ((sign(minutes) * ((abs(minutes) * 20 + timed) // (2 * timed)))::BIGINT * 0.1)::VARCHAR
FROM viewing
UNION ALL
SELECT 'Engagement', 'Completion Rate (%)', (((finished * 2000 + sessions) // (2 * sessions)) * 0.1)::VARCHAR
FROM viewing
UNION ALL
SELECT
    'Content',
    'Top Movie',
    (
        SELECT title
        FROM movies
        JOIN watch_events USING (movie_id)
        GROUP BY movie_id, title
        ORDER BY count(*) DESC, movie_id
        LIMIT 1
    )
UNION ALL
SELECT 'Risk', 'Inactive Paying Users', count(*)::VARCHAR
FROM active
ANTI JOIN watch_events USING (user_id)
WHERE plan IN ('Basic', 'Premium')
