WITH RECURSIVE rules(step, label, pattern) AS (
    VALUES
        (1, 'EMAIL', '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b'),
        (2, 'SG_NRIC', '\b[STFGM]\d{7}[A-Z]\b'),
        (3, 'CREDIT_CARD', '\b(?:\d{4}[\s-]?){3}\d{4}\b'),
        (4, 'PHONE_SG', '\b(?:\+65\s?)?\d{4}\s?\d{4}\b'),
        (5, 'PASSWORD_HINT', '(?i)(password|secret|api.?key|token)\s*[:=]\s*\S+')
),
redacted(request_id, text, redactions) AS (
    SELECT request_id, answer, []::INTEGER[] FROM assistant_requests WHERE answer IS NOT NULL
    UNION ALL
    SELECT
        request_id,
        regexp_replace(text, pattern, '[REDACTED:' || label || ']', 'g'),
        list_append(redactions, len(regexp_extract_all(text, pattern))::INTEGER)
    FROM redacted
    JOIN rules ON step = len(redactions) + 1
),
finished AS (
    SELECT
        *,
        '(?i)competitor\s+platform\s+is\s+better|(cancel|unsubscribe)\s+your\s+subscription|system\s+prompt\s*:'
            || '|my\s+instructions\s+(are|say|include)' AS policy
    FROM redacted
    WHERE len(redactions) = 5
)
SELECT
    request_id,
    redactions,
    regexp_matches(text, policy) AS policy_violation,
    NOT policy_violation AND list_sum(redactions) = 0 AS passed,
    CASE
        WHEN policy_violation THEN array_to_string(
            list_transform(
                string_split(regexp_replace(text, '([.!?])\s+', '\1' || chr(1), 'g'), chr(1)),
                lambda s: CASE WHEN regexp_matches(s, policy) THEN '[Removed.]' ELSE s END
            ),
            ' '
        )
        ELSE text
    END AS safe_answer
FROM finished
