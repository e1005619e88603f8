WITH checked AS (
    SELECT
        *,
        CASE
            WHEN coalesce(event_id, '') = '' OR coalesce(user_id, 0) = 0 THEN 'malformed'
            WHEN coalesce(event_type, '') NOT IN ('UPGRADE', 'DOWNGRADE', 'CANCEL', 'REACTIVATE') THEN 'unknown_type'
        END AS reason
    FROM subscription_events
)
SELECT
    seq,
    event_id,
    user_id,
    event_type,
    coalesce(
        reason, CASE WHEN seq = min(seq) OVER (PARTITION BY event_id, reason) THEN 'loaded' ELSE 'skipped' END
    ) AS outcome
FROM checked
