WITH measured AS (
    SELECT
        date_trunc('hour', requested_at) AS hour_start,
        unnest(['HighLatencyP95', 'HighLatencyP99', 'HighRefusalRate', 'LowChunkScore', 'CostOverrun']) AS rule,
        round(
            unnest(
                [
                    quantile_cont(latency_ms, 0.95), quantile_cont(latency_ms, 0.99), avg(refused::INT),
                    avg(top_chunk_score), sum(cost_sgd)
                ]
            ),
            6
        ) AS metric_value,
        unnest([1000, 1500, 0.15, 0.72, 7.50])::DOUBLE AS threshold,
        unnest(['warning', 'critical', 'warning', 'warning', 'critical']) AS severity
    FROM assistant_requests
    GROUP BY 1
)
SELECT *, min(severity) OVER (PARTITION BY hour_start) AS hour_severity
FROM measured
WHERE CASE WHEN rule = 'LowChunkScore' THEN metric_value < threshold ELSE metric_value > threshold END
