WITH scaled AS (
    SELECT
        user_id,
        churned,
        list_transform(
            [
                watch_minutes_avg / nullif(stddev_pop(watch_minutes_avg) OVER (), 0),
                days_since_last_watch / nullif(stddev_pop(days_since_last_watch) OVER (), 0),
                tenure_months / nullif(stddev_pop(tenure_months) OVER (), 0),
                support_tickets_count / nullif(stddev_pop(support_tickets_count) OVER (), 0)
            ],
            lambda x: coalesce(x, 0)
        ) AS point
    FROM churn_samples
),
nearest AS (
    SELECT
        a.user_id,
        a.churned,
        b.user_id AS neighbour,
        b.churned AS vote,
        row_number() OVER (
            PARTITION BY a.user_id ORDER BY round(list_distance(a.point, b.point), 9), b.user_id
        ) AS place
    FROM scaled a
    LEFT JOIN scaled b ON a.user_id <> b.user_id
    QUALIFY place <= 5
)
SELECT
    user_id,
    coalesce(list(neighbour ORDER BY place) FILTER (neighbour IS NOT NULL), []) AS neighbour_ids,
    coalesce(sum(vote), 0)::INTEGER AS churn_votes,
    (2 * churn_votes > count(vote))::INTEGER AS predicted,
    churned
FROM nearest
GROUP BY user_id, churned
