WITH RECURSIVE requests AS (
    SELECT request_id, client_key, requested_at FROM assistant_requests WHERE client_key IS NOT NULL
),
windows AS (
    SELECT client_key, min(requested_at) AS window_start FROM requests GROUP BY client_key
    UNION ALL
    SELECT r.client_key, min(requested_at)
    FROM windows w
    JOIN requests r ON r.client_key = w.client_key AND requested_at >= window_start + INTERVAL 60 SECOND
    GROUP BY r.client_key
)
SELECT
    request_id,
    r.client_key,
    window_start,
    row_number() OVER (PARTITION BY r.client_key, window_start ORDER BY requested_at, request_id) AS request_number,
    request_number <= 100 AS allowed
FROM requests r
ASOF JOIN windows w ON w.client_key = r.client_key AND window_start <= requested_at
