WITH strata AS (
    SELECT
        if(grouping(plan) = 1, 'All', plan) AS stratum,
        grouping(plan) = 1 AS is_pooled,
        count(monthly_spend_sgd + watch_minutes_avg) AS pair_rows,
        nullif(corr(monthly_spend_sgd, watch_minutes_avg), 'NaN'::DOUBLE) AS correlation
    FROM churn_samples
    GROUP BY ROLLUP (plan)
)
SELECT
    *,
    max(correlation) FILTER (is_pooled) OVER () AS pooled_correlation,
    correlation - pooled_correlation AS gap,
    coalesce(round(correlation, 9) * round(pooled_correlation, 9) < 0, false) AS reversed
FROM strata
