WITH RECURSIVE finished AS (
    SELECT user_id, watch_started FROM watch_events WHERE completed
),
bursts AS (
    SELECT t.user_id, t.watch_started AS alert_at, count(*) AS completions
    FROM (SELECT DISTINCT * FROM finished) t
    JOIN finished f
        ON f.user_id = t.user_id AND f.watch_started > t.watch_started - INTERVAL 2 HOUR
            AND f.watch_started <= t.watch_started
    GROUP BY ALL
    HAVING count(*) >= 3
),
fired AS (
    SELECT user_id, min(alert_at) AS alert_at FROM bursts GROUP BY user_id
    UNION ALL
    SELECT b.user_id, min(b.alert_at)
    FROM fired f
    JOIN bursts b ON b.user_id = f.user_id AND b.alert_at > f.alert_at + INTERVAL 4 HOUR
    GROUP BY b.user_id
)
SELECT * FROM fired JOIN bursts USING (user_id, alert_at)
