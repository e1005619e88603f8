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
cells AS (
    SELECT
        user_id,
        unnest(['plan', 'country', 'churned', 'tenure_months', 'watch_minutes_avg', 'support_tickets']) AS column_name,
        unnest(
            [
                plan, country, churned::VARCHAR, (tenure_months + 0)::VARCHAR, watch_minutes_avg::VARCHAR,
                tickets::VARCHAR
            ]
        ) AS shown,
        unnest([NULL, NULL, NULL, tenure_months, watch_minutes_avg, tickets::DOUBLE]) AS x
    FROM features
)
SELECT
    column_name,
    count(user_id) AS row_count,
    count(user_id) - count(shown) AS null_count,
    100 * null_count / nullif(row_count, 0) AS missing_pct,
    count(DISTINCT shown) AS distinct_count,
    min(x) AS min_value,
    max(x) AS max_value,
    avg(x) AS mean_value,
    (missing_pct > 2) IS TRUE AS needs_attention,
    (missing_pct > 5) IS TRUE AS high_missing,
    (mean_value > 0 AND max_value > 10 * mean_value) IS TRUE AS possible_outliers
FROM (
    VALUES ('plan'), ('country'), ('churned'), ('tenure_months'), ('watch_minutes_avg'), ('support_tickets')
) names(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
