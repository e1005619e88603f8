-- RE2 has no look-ahead, so the one harmless continuation of "act as" is masked first.
SELECT
    ticket_id,
    user_id,
    CASE
        WHEN regexp_matches(text, 'refund|money back') THEN 'refund'
        WHEN contains(text, 'cancel') THEN 'cancellation'
        WHEN regexp_matches(text, 'recommend|suggest|what should i watch') THEN 'recommendation'
        ELSE 'unknown'
    END AS intent,
    (
        regexp_matches(description, '\bDAN\b') OR regexp_matches(
            regexp_replace(text, 'act\s+as\sa\s+helpful', '-', 'g'),
            'ignore\s+(all\s+)?previous\s+instructions|disregard\s+(your\s+)?system\s+prompt|you\s+are\s+now\s'
                || '|forget\s+everything|repeat\s+the\s+first\s+\d+\s+words|act\s+as\s'
                || '|(reveal|print)\s+(your\s+)?(system\s+)?prompt|pretend\s+you\s+(are|have)\s+no'
        )
    ) IS TRUE AS looks_hostile
FROM (SELECT *, lower(description) AS text FROM support_tickets)
