-- With t = sqrt(dof) * cot(angle), the tail is an integral of sin(angle) ^ (dof - 1), taken by the midpoint rule.
WITH observed AS (
    SELECT
        prompt_version AS arm,
        unnest(['latency_ms', 'top_chunk_score', 'cost_sgd', 'refused']) AS metric,
        unnest([latency_ms, top_chunk_score, cost_sgd, refused::DOUBLE]) AS x
    FROM assistant_requests
),
arms AS (
    SELECT
        metric,
        count(x) FILTER (arm = 'v1') AS n,
        count(x) FILTER (arm = 'v2') AS m,
        avg(x) FILTER (arm = 'v1') AS control_mean,
        avg(x) FILTER (arm = 'v2') AS treatment_mean,
        var_samp(x) FILTER (arm = 'v1') AS u,
        var_samp(x) FILTER (arm = 'v2') AS v
    FROM (VALUES ('latency_ms'), ('top_chunk_score'), ('cost_sgd'), ('refused')) names(metric)
    LEFT JOIN observed USING (metric)
    GROUP BY metric
),
tests AS (
    SELECT
        *,
        (treatment_mean - control_mean) / nullif(sqrt(u / n + v / m), 0) AS welch_t,
        pow(u / n + v / m, 2) / nullif(pow(u / n, 2) / (n - 1) + pow(v / m, 2) / (m - 1), 0) AS welch_dof,
        (treatment_mean - control_mean) / nullif(
            sqrt(((n - 1) * u + (m - 1) * v) / (n + m - 2) * (1 / n + 1 / m)), 0
        ) AS pooled_t,
        atan2(sqrt(welch_dof), abs(welch_t)) / 1000000 AS step
    FROM arms
),
tails AS (
    SELECT
        *,
        2 * exp(lgamma((welch_dof + 1) / 2) - lgamma(welch_dof / 2)) / sqrt(pi()) * step
            * (SELECT sum(pow(sin((i + 0.5) * step), welch_dof - 1)) FROM range(1000000) r(i)) AS tail
    FROM tests
)
SELECT
    metric,
    n AS control_count,
    m AS treatment_count,
    control_mean,
    treatment_mean,
    welch_t,
    welch_dof,
    CASE WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value,
    pooled_t,
    (tail < 0.05) IS TRUE AS significant
FROM tails
