SELECT
    CASE
        WHEN top_chunk_score <= 0.2 THEN 1
        WHEN top_chunk_score <= 0.4 THEN 2
        WHEN top_chunk_score <= 0.6 THEN 3
        WHEN top_chunk_score <= 0.8 THEN 4
        ELSE 5
    END AS score_bin,
    count(*) AS requests,
    avg(top_chunk_score) AS mean_score,
    avg((NOT golden.should_refuse)::INT) AS positive_rate
FROM assistant_requests
WHERE golden.should_refuse IS NOT NULL AND top_chunk_score BETWEEN 0 AND 1
GROUP BY 1
