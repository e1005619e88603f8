WITH checked AS (
    SELECT
        request_id,
        unnest(
            [
                'score_in_range', 'low_score_refuses', 'answer_word_limit', 'refusal_is_short', 'answer_has_sources',
                'response_time'
            ]
        ) AS invariant,
        unnest(
            [
                top_chunk_score BETWEEN 0 AND 1, refused = (top_chunk_score < 0.65),
                len(regexp_extract_all(answer, '[^\s\v\x85\pZ]+')) <= 400, length(answer) * refused::INT <= 50,
                len(retrieved) + refused::INT > 0, latency_ms <= 2000
            ]
        ) AS holds
    FROM assistant_requests
    RIGHT JOIN (SELECT 1) ON true
)
SELECT
    invariant,
    count(holds) AS checked_requests,
    count(*) FILTER (NOT holds) AS failed_requests,
    min(request_id) FILTER (NOT holds) AS first_failed_id
FROM checked
GROUP BY invariant
