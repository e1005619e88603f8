-- The p-value is the density of the statistic's square root, integrated by the midpoint rule.
WITH numbers AS (
    SELECT
        user_id,
        unnest(
            [
                'churned', 'days_since_last_watch', 'monthly_spend_sgd', 'support_tickets_count', 'tenure_months',
                'watch_minutes_avg'
            ]
        ) AS name,
        unnest(
            [churned, days_since_last_watch, monthly_spend_sgd, support_tickets_count, tenure_months, watch_minutes_avg]
        ) AS x
    FROM churn_samples
    RIGHT JOIN (SELECT 1) ON true
),
levels AS (
    SELECT user_id, unnest(['churned', 'country', 'plan']) AS name, unnest([churned::VARCHAR, country, plan]) AS level
    FROM churn_samples
    RIGHT JOIN (SELECT 1) ON true
),
margins AS (
    SELECT name, level, count(level) AS n FROM levels GROUP BY ALL
),
cells AS (
    SELECT
        a.name AS column_a,
        b.name AS column_b,
        a.level AS level_a,
        b.level AS level_b,
        a.n * b.n / (SELECT nullif(count(*), 0) FROM churn_samples) AS expected,
        (
            SELECT count(*)
            FROM levels p
            JOIN levels q USING (user_id)
            WHERE p.name = a.name AND p.level = a.level AND q.name = b.name AND q.level = b.level
        ) AS observed
    FROM margins a
    JOIN margins b ON a.name < b.name
),
tests AS (
    SELECT
        column_a,
        column_b,
        sum(observed)::BIGINT AS pair_rows,
        greatest(count(DISTINCT level_a) - 1, 0) * (count(DISTINCT level_b) - 1) AS dof,
        CASE
            WHEN dof > 0 THEN sqrt(
                sum(pow(observed - expected, 2) / expected) / pair_rows
                    / (least(count(DISTINCT level_a), count(DISTINCT level_b)) - 1)
            )
        END AS strength,
        CASE
            WHEN dof = 1 THEN sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected)
            WHEN dof > 1 THEN sum(pow(observed - expected, 2) / expected)
        END AS chi_square
    FROM cells
    GROUP BY column_a, column_b
),
tails AS (
    SELECT
        *,
        (
            SELECT sum(exp((dof - 1) * ln(r) - r * r / 2 - (dof / 2 - 1) * ln(2) - lgamma(nullif(dof, 0) / 2))) * 5e-5
            FROM (SELECT sqrt(chi_square) + (i + 0.5) * 5e-5 AS r FROM range(400000) steps(i))
        ) AS tail
    FROM tests
)
SELECT
    column_a,
    column_b,
    'cramers_v' AS measure,
    pair_rows,
    strength,
    chi_square,
    dof,
    CASE WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value
FROM tails
UNION ALL
SELECT a.name, b.name, 'pearson', count(a.x + b.x), nullif(corr(a.x, b.x), 'NaN'::DOUBLE), NULL, NULL, NULL
FROM numbers a
JOIN numbers b ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.name < b.name
GROUP BY a.name, b.name
