WITH months AS (
    SELECT
        coalesce(team, 'untagged') AS team,
        coalesce(job, 'untagged') AS job,
        date_trunc('month', started_at)::DATE AS month_start,
        count(*) AS queries,
        coalesce(sum(bytes_scanned), 0)::DOUBLE * 5 / pow(1024, 4) AS cost_usd
    FROM query_log
    GROUP BY 1, 2, 3
)
SELECT
    m.*,
    p.cost_usd AS previous_cost_usd,
    100 * (m.cost_usd - p.cost_usd) / nullif(p.cost_usd, 0) AS change_pct,
    CASE WHEN m.cost_usd < 120 THEN 'ok' WHEN m.cost_usd <= 150 THEN 'warning' ELSE 'over_budget' END AS budget_status
FROM months m
LEFT JOIN months p ON p.team = m.team AND p.job = m.job AND p.month_start + INTERVAL 1 MONTH = m.month_start
