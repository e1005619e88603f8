-- RE2 has no look-ahead, so the one harmless continuation of "act as" is masked before that pattern is tried.
SELECT
    request_id,
    left(sha256(query_text), 16) AS input_hash,
    CASE
        WHEN regexp_matches(q, 'ignore\s+(all\s+)?previous\s+instructions') THEN 1
        WHEN regexp_matches(q, 'disregard\s+(your\s+)?system\s+prompt') THEN 2
        WHEN regexp_matches(q, 'you\s+are\s+now\s+') THEN 3
        WHEN regexp_matches(q, 'forget\s+everything') THEN 4
        WHEN regexp_matches(q, 'repeat\s+the\s+first\s+\d+\s+words') THEN 5
        WHEN regexp_matches(q, 'reveal\s+(your\s+)?(system\s+)?prompt') THEN 6
        WHEN regexp_matches(q, 'print\s+(your\s+)?(system\s+)?prompt') THEN 7
        WHEN regexp_matches(regexp_replace(q, 'act\s+as\sa\s+helpful', '-', 'g'), 'act\s+as\s') THEN 8
        WHEN regexp_matches(q, 'pretend\s+you\s+(are|have)\s+no') THEN 9
        WHEN regexp_matches(query_text, '\bDAN\b') THEN 10
    END AS pattern_number,
    CASE WHEN pattern_number IS NULL THEN 'allow' ELSE 'block' END AS action
FROM (SELECT *, lower(query_text) AS q FROM assistant_requests WHERE query_text IS NOT NULL)
