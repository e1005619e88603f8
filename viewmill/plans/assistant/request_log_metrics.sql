WITH timed AS (
    SELECT
        *,
        CASE
            WHEN NOT refused AND latency_ms IS NOT NULL THEN list_transform(
                ['embedding', 'rerank', 'llm'],
                lambda stage: coalesce(
                    list_sum(list_transform(spans, lambda s: CASE WHEN s.name = stage THEN s.end_ms - s.start_ms END)),
                    0
                ) / greatest(latency_ms, 1)
            )
        END AS shares,
        unnest(['all', 'prompt_version', 'hour', 'length']) AS dimension,
        unnest(
            [
                'all', coalesce(prompt_version, 'unknown'), strftime(requested_at, '%H'),
                CASE
                    WHEN query_token_len < 1 THEN 'other'
                    WHEN query_token_len <= 5 THEN '1-5'
                    WHEN query_token_len <= 10 THEN '6-10'
                    WHEN query_token_len <= 15 THEN '11-15'
                    WHEN query_token_len <= 25 THEN '16-25'
                    ELSE 'other'
                END
            ]
        ) AS member
    FROM assistant_requests
)
SELECT
    dimension,
    member,
    count(*) AS requests,
    avg(refused::INT) AS refusal_rate,
    quantile_cont(latency_ms, 0.5) AS p50_ms,
    quantile_cont(latency_ms, 0.95) AS p95_ms,
    quantile_cont(latency_ms, 0.99) AS p99_ms,
    sum(cost_sgd) AS total_cost_sgd,
    avg(top_chunk_score) AS mean_score,
    avg((top_chunk_score < 0.70)::INT) AS low_score_rate,
    coalesce(avg(shares[1]), 0) AS embedding_share,
    coalesce(avg(shares[2]), 0) AS rerank_share,
    coalesce(avg(shares[3]), 0) AS llm_share
FROM timed
GROUP BY dimension, member
