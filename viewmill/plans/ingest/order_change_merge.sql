WITH entries AS (
    SELECT *, max(seq) FILTER (op <> 'update') OVER (PARTITION BY order_id) AS last_reset
    FROM order_feed
    WHERE order_id IS NOT NULL AND op IN ('insert', 'update', 'delete')
)
SELECT
    order_id,
    last(user_id ORDER BY seq) FILTER (op = 'insert' OR list_contains(changed, 'user_id')) AS user_id,
    last(plan ORDER BY seq) FILTER (op = 'insert' OR list_contains(changed, 'plan')) AS plan,
    last(currency ORDER BY seq) FILTER (op = 'insert' OR list_contains(changed, 'currency')) AS currency,
    last(amount_local ORDER BY seq) FILTER (op = 'insert' OR list_contains(changed, 'amount_local')) AS amount_local,
    last(status ORDER BY seq) FILTER (op = 'insert' OR list_contains(changed, 'status')) AS status,
    max(seq) AS last_seq
FROM entries
WHERE (last_reset IS NULL OR seq >= last_reset) AND op <> 'delete'
GROUP BY order_id
