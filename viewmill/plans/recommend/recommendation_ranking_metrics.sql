WITH views AS (
    SELECT *, watch_started < DATE '2025-04-01' AS is_past
    FROM watch_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
charts AS (
    SELECT list(movie_id ORDER BY n DESC, movie_id) AS titles
    FROM (SELECT movie_id, count(*) AS n FROM views WHERE is_past GROUP BY 1)
),
viewers AS (
    SELECT
        list(DISTINCT movie_id) FILTER (is_past) AS past,
        coalesce(list(DISTINCT movie_id) FILTER (NOT is_past AND completed), []) AS later
    FROM views
    GROUP BY user_id
    HAVING bool_or(is_past)
),
lists AS (
    SELECT
        list_filter(titles, lambda t: NOT list_contains(past, t))[:10] AS offered,
        list_filter(later, lambda t: NOT list_contains(past, t)) AS relevant
    FROM viewers, charts
),
scored AS (
    SELECT k, len(list_intersect(offered[:k], relevant)) AS found, relevant
    FROM (SELECT unnest([3, 5, 10]) AS k)
    LEFT JOIN lists ON true
)
SELECT
    k,
    count(relevant) AS evaluated_users,
    coalesce(sum(found), 0)::BIGINT AS hits,
    avg(found / k) AS mean_precision,
    avg(found / greatest(len(relevant), 1)) AS mean_recall
FROM scored
GROUP BY k
