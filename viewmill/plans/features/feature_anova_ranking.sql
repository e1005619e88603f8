WITH observed AS (
    SELECT
        churned,
        unnest(
            ['watch_minutes_avg', 'days_since_last_watch', 'tenure_months', 'support_tickets_count', 'engagement_score']
        ) AS feature,
        unnest(
            [
                watch_minutes_avg, days_since_last_watch, tenure_months, support_tickets_count,
                watch_minutes_avg / (greatest(days_since_last_watch, 0) + 1.0)
            ]
        ) AS x
    FROM churn_samples
    RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT churned, 'country_' || level, (country = level)::INT
    FROM (
        SELECT *, unnest((SELECT list_sort(list(DISTINCT country))[2:] FROM churn_samples)) AS level
        FROM churn_samples
    )
    UNION ALL
    SELECT churned, 'plan_' || level, (plan = level)::INT
    FROM (SELECT *, unnest((SELECT list_sort(list(DISTINCT plan))[2:] FROM churn_samples)) AS level FROM churn_samples)
),
centred AS (
    SELECT
        *,
        avg(x) OVER (PARTITION BY feature, churned) AS own,
        avg(x) OVER (PARTITION BY feature) AS overall,
        var_pop(x) OVER (PARTITION BY feature, churned) AS spread
    FROM observed
),
scored AS (
    SELECT
        feature,
        round(
            sum(pow(own - overall, 2)) / nullif(count(DISTINCT churned) - 1, 0) / nullif(sum(spread), 0)
                * (count(*) - count(DISTINCT churned)),
            9
        ) AS f_score
    FROM centred
    GROUP BY feature
)
SELECT
    *,
    (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INTEGER AS feature_rank,
    feature_rank <= 8 AS selected
FROM scored
