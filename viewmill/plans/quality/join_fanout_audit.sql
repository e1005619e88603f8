WITH joined AS (
    SELECT
        CASE
            WHEN subscription_id IS NULL THEN 'events_only'
            WHEN view_number IS NULL THEN 'subscriptions_only'
            ELSE 'both'
        END AS presence,
        user_id,
        view_number,
        subscription_id,
        periods
    FROM (SELECT user_id, row_number() OVER () AS view_number FROM watch_events)
    FULL JOIN (
        SELECT user_id, subscription_id, count(*) OVER (PARTITION BY user_id) AS periods FROM subscriptions
    ) USING (user_id)
)
SELECT
    presence,
    count(DISTINCT user_id) AS user_ids,
    count(DISTINCT view_number) AS event_rows,
    count(DISTINCT subscription_id) AS subscription_rows,
    count(coalesce(view_number, subscription_id)) AS joined_rows,
    count(DISTINCT user_id) FILTER (periods > 1) AS repeated_ids,
    (SELECT count(*) = count(DISTINCT user_id) FROM subscriptions) AS many_to_one
FROM (VALUES ('both'), ('events_only'), ('subscriptions_only')) classes(presence)
LEFT JOIN joined USING (presence)
GROUP BY presence
