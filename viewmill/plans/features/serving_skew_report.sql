WITH priced AS (
    SELECT
        plan,
        monthly_spend_sgd AS spend,
        frozen_fill,
        coalesce(median(spend) OVER (PARTITION BY plan), frozen_fill) AS refit_median
    FROM churn_samples
    JOIN (VALUES ('Free', 0.005), ('Basic', 12.91), ('Premium', 19.945)) fills(plan, frozen_fill) USING (plan)
),
fenced AS (
    SELECT
        *,
        2.5 * quantile_cont(coalesce(spend, refit_median), 0.75) OVER ()
            - 1.5 * quantile_cont(coalesce(spend, refit_median), 0.25) OVER () AS refit_cap
    FROM priced
),
repaired AS (
    SELECT
        *,
        least(coalesce(spend, frozen_fill), 38.1925) AS frozen,
        least(coalesce(spend, refit_median), refit_cap) AS refit
    FROM fenced
)
SELECT
    plan,
    count(*) AS total_users,
    refit_median,
    refit_cap,
    avg(frozen) AS frozen_mean,
    avg(refit) AS refit_mean,
    round(max(abs(frozen - refit)), 9) AS max_gap,
    count(*) FILTER (abs(frozen - refit) > 0.000001) AS skewed_users
FROM repaired
GROUP BY plan, refit_median, refit_cap
