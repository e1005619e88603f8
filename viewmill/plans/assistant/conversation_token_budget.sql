WITH turns AS (
    SELECT conv_id, turn, sum((coalesce(length(text), 0) + 3) // 4)::BIGINT AS turn_tokens
    FROM conversations
    WHERE turn IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT *, (2000 + sum(turn_tokens) OVER (PARTITION BY conv_id ORDER BY turn))::BIGINT AS cumulative_tokens
    FROM turns
)
SELECT
    *,
    cumulative_tokens / 128000 AS context_share,
    cumulative_tokens * 2.5e-6 AS input_cost_usd,
    CASE
        WHEN cumulative_tokens > 96000 THEN 'HIGH'
        WHEN cumulative_tokens > 51200 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS quality_risk
FROM running
