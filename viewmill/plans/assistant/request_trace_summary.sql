WITH traces AS (
    SELECT request_id, latency_ms, list_filter(coalesce(spans, []), lambda s: s IS NOT NULL) AS stages
    FROM assistant_requests
),
timed AS (
    SELECT *, list_transform(stages, lambda s: coalesce(s.end_ms - s.start_ms, 0)) AS times FROM traces
)
SELECT
    request_id,
    len(stages)::INTEGER AS span_count,
    coalesce(list_sum(times), 0) AS span_ms,
    latency_ms AS total_ms,
    stages[list_position(times, list_max(times))].name AS slowest_span,
    list_max(times) AS slowest_ms,
    list_transform(list_filter(stages, lambda s: s.status = 'error'), lambda s: s.name) AS failed_spans
FROM timed
