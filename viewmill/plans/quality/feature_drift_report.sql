WITH features AS (
    SELECT
        user_id,
        plan,
        country,
        churned,
        signup_date,
        round((DATE '2026-06-01' - signup_date) / 30.44, 1) AS tenure_months,
        (SELECT avg(watch_minutes::DOUBLE) FROM watch_events e WHERE e.user_id = u.user_id) AS watch_minutes_avg,
        (SELECT count(*) FROM support_tickets t WHERE t.user_id = u.user_id) AS tickets
    FROM users u
),
halves AS (
    SELECT *, row_number() OVER (ORDER BY signup_date NULLS LAST, user_id) > count(*) OVER () // 2 AS recent
    FROM features
),
observed AS (
    SELECT
        recent,
        unnest(['tenure_months', 'watch_minutes_avg', 'support_tickets']) AS feature,
        unnest([tenure_months, watch_minutes_avg, tickets::DOUBLE]) AS x
    FROM halves
),
gaps AS (
    SELECT
        *,
        abs(
            count(*) FILTER (recent) OVER upto / nullif(count(*) FILTER (recent) OVER whole, 0)
                - count(*) FILTER (NOT recent) OVER upto / nullif(count(*) FILTER (NOT recent) OVER whole, 0)
        ) AS gap
    FROM observed
    WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY x)
),
compared AS (
    SELECT
        feature,
        count(x) FILTER (NOT recent) AS baseline_count,
        count(x) FILTER (recent) AS current_count,
        avg(x) FILTER (NOT recent) AS baseline_mean,
        avg(x) FILTER (recent) AS current_mean,
        abs(current_mean - baseline_mean) > 0.15 * abs(baseline_mean) AS mean_shifted,
        max(gap) AS ks_statistic
    FROM (VALUES ('tenure_months'), ('watch_minutes_avg'), ('support_tickets')) names(feature)
    LEFT JOIN gaps USING (feature)
    GROUP BY feature
),
tested AS (
    SELECT
        *,
        CASE
            WHEN ks_statistic = 0 THEN 1
            ELSE list_sum(
                list_transform(
                    range(1, 5000),
                    lambda k: 2 * pow(-1, k - 1) * exp(
                        -2 * pow(k * ks_statistic, 2) * baseline_count * current_count
                            / (baseline_count + current_count)
                    )
                )
            )
        END AS tail
    FROM compared
)
SELECT
    * EXCLUDE (tail),
    CASE WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value,
    tail < 0.05 AS drifted,
    count(*) FILTER (tail < 0.05) OVER () >= 2 AS dataset_drift
FROM tested
