SELECT
    e.country,
    count(*) AS sessions,
    count(DISTINCT user_id) AS viewers,
    avg(watch_minutes) AS avg_minutes,
    sum(sum(watch_minutes)) OVER () / sum(count(*)) OVER () AS benchmark_minutes
FROM watch_events e
JOIN users USING (user_id)
WHERE watch_minutes BETWEEN 1 AND 300 AND NOT churned AND e.country IS NOT NULL
GROUP BY e.country
HAVING count(*) >= 30
QUALIFY avg_minutes > benchmark_minutes
