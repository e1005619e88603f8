WITH latest AS (
    SELECT *
    FROM subscription_events
    WHERE occurred_at IS NOT NULL AND event_type IN ('UPGRADE', 'DOWNGRADE', 'CANCEL', 'REACTIVATE')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY occurred_at DESC, seq DESC) = 1
),
changed AS (
    SELECT
        user_id,
        CASE WHEN event_type <> 'CANCEL' THEN new_plan ELSE plan END AS plan,
        churned,
        CASE WHEN event_type = 'CANCEL' THEN occurred_at END AS deleted_at
    FROM users
    LEFT JOIN latest USING (user_id)
)
SELECT *, 'SGD' AS currency FROM changed WHERE (churned AND plan = 'Free') IS NOT TRUE
