WITH tests AS (
    SELECT
        eval_run,
        answer_relevance AS v,
        list_filter(coalesce(retrieved, []), lambda e: e IS NOT NULL) AS entries,
        list_distinct(coalesce(golden.relevant_chunk_ids, [])) AS wanted,
        list_transform(
            list_filter(coalesce(claims, []), lambda c: c IS NOT NULL),
            lambda c: regexp_extract_all(lower(c), '[^\s\v\x85\pZ]{5,}')
        ) AS claim_words,
        lower(coalesce(array_to_string(list_transform(retrieved, lambda e: e.text), ' '), '')) AS context
    FROM assistant_requests
    WHERE eval_run IS NOT NULL AND answer_relevance IS NOT NULL AND NOT golden.should_refuse
),
scores AS (
    SELECT
        eval_run,
        v,
        coalesce(
            len(list_filter(entries, lambda e: list_contains(wanted, e.chunk_id))) / nullif(len(entries), 0), 0
        ) AS p,
        coalesce(
            len(list_intersect(wanted, list_transform(entries, lambda e: e.chunk_id))) / nullif(len(wanted), 0), 1
        ) AS r,
        coalesce(
            len(
                list_filter(
                    claim_words,
                    lambda ws: len(list_filter(ws, lambda w: contains(context, w))) >= greatest(1, len(ws) // 2)
                )
            ) / nullif(len(claim_words), 0),
            1
        ) AS f
    FROM tests
),
combined AS (
    SELECT *, CASE WHEN least(p, r, f, v) > 0 THEN 4 / (1 / p + 1 / r + 1 / f + 1 / v) ELSE 0 END AS c
    FROM scores
)
SELECT
    eval_run,
    count(*) AS requests,
    avg(p) AS mean_precision,
    avg(r) AS mean_recall,
    avg(f) AS mean_faithfulness,
    avg(v) AS mean_relevance,
    avg(c) AS mean_composite,
    count(*) FILTER (round(c, 9) < 0.65) AS flagged_requests,
    CASE
        WHEN round(avg(f), 9) < 0.85 OR round(avg(c), 9) < 0.75 THEN 'BLOCK'
        WHEN round(avg(p), 9) < 0.65 OR round(avg(r), 9) < 0.75 OR round(avg(v), 9) < 0.80 THEN 'WARN'
        ELSE 'PASS'
    END AS verdict
FROM combined
GROUP BY eval_run
