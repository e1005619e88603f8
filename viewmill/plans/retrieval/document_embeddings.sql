WITH tokens AS (
    SELECT doc_id, md5(unnest(regexp_extract_all(lower(text), '[^\s\v]+'))) AS digest FROM documents
),
axes AS (
    SELECT doc_id, i, count(*) AS n, avg(('0x' || digest[2 * i + 1:2 * i + 2])::INTEGER) - 127.5 AS mean
    FROM (SELECT *, unnest(range(16)) AS i FROM tokens)
    GROUP BY ALL
),
pooled AS (
    SELECT doc_id, n, list(mean ORDER BY i) AS means, sqrt(sum(mean * mean)) AS size FROM axes GROUP BY ALL
)
SELECT
    doc_id,
    coalesce(n, 0) AS token_count,
    CASE WHEN size > 0 THEN list_transform(means, lambda x: x / size) END AS embedding
FROM documents
LEFT JOIN pooled USING (doc_id)
