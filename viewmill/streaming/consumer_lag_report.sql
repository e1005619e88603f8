WITH offsets AS (
    SELECT
        consumer,
        log_partition,
        count(received_at) AS end_offset,
        count(*) FILTER (received_at < committed_before) AS committed_offset
    FROM (
        SELECT *, unnest([0, 1, 2]) AS log_partition
        FROM (
            VALUES ('warehouse', TIMESTAMP '2025-06-30'), ('recommender', TIMESTAMP '2025-06-01')
        ) consumers(consumer, committed_before)
    )
    LEFT JOIN watch_events ON (coalesce(user_id, 0) % 3 + 3) % 3 = log_partition
    GROUP BY ALL
)
SELECT
    *,
    end_offset - committed_offset AS lag_messages,
    (sum(end_offset - committed_offset) OVER (PARTITION BY consumer))::BIGINT AS total_lag
FROM offsets
