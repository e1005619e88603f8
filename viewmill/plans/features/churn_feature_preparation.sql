WITH filled AS (
    SELECT *, coalesce(monthly_spend_sgd, median(monthly_spend_sgd) OVER (PARTITION BY plan)) AS spend
    FROM churn_samples
),
fenced AS (
    SELECT
        *,
        quantile_cont(spend, 0.25) OVER () AS q1,
        quantile_cont(spend, 0.75) OVER () AS q3,
        (SELECT list_sort(list(DISTINCT country)) FROM churn_samples) AS countries
    FROM filled
)
SELECT
    user_id,
    watch_minutes_avg / nullif(days_since_last_watch::BIGINT + 1, 0) AS engagement_score,
    CASE
        WHEN tenure_months NOT BETWEEN 0 AND 36 THEN NULL
        WHEN tenure_months < 3 THEN 'new'
        WHEN tenure_months < 12 THEN 'growing'
        WHEN tenure_months < 24 THEN 'established'
        ELSE 'veteran'
    END AS tenure_bucket,
    spend AS spend_filled,
    CASE
        WHEN spend IS NOT NULL THEN least(greatest(spend, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))
    END AS spend_capped,
    CASE plan WHEN 'Free' THEN 0 WHEN 'Basic' THEN 1 WHEN 'Premium' THEN 2 END AS plan_level,
    list_transform(countries[2:], lambda other: (other = country)::INTEGER) AS country_flags
FROM fenced
