SELECT
    count(*) AS total_events,
    coalesce(sum(watch_minutes), 0)::BIGINT AS total_minutes,
    count(DISTINCT user_id) AS unique_users,
    avg(coalesce(watch_minutes, 0)) AS avg_minutes,
    100 * avg((completed IS TRUE)::INT) AS completion_pct
FROM watch_events
