WITH halves AS (
    SELECT *, row_number() OVER (ORDER BY signup_date NULLS LAST, user_id) > count(*) OVER () // 2 AS recent
    FROM users
),
counts AS (
    SELECT column_name, value, count(*) FILTER (NOT recent) AS n, count(*) FILTER (recent) AS m
    FROM (
        SELECT
            recent,
            unnest(['country', 'plan', 'churned']) AS column_name,
            unnest([country, plan, churned::VARCHAR]) AS value
        FROM halves
    )
    GROUP BY ALL
)
SELECT
    column_name,
    value,
    n / greatest(sum(n) OVER whole, 1) AS baseline_share,
    m / greatest(sum(m) OVER whole, 1) AS current_share,
    round(abs(current_share - baseline_share), 12) > 0.1 AS flagged
FROM counts
WINDOW whole AS (PARTITION BY column_name)
