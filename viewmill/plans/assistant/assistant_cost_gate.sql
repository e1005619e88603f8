SELECT
    request_id,
    requested_at::DATE AS request_date,
    count(*) OVER so_far AS queries_today,
    sum(coalesce(cost_sgd, 0)) OVER so_far AS spend_today_sgd,
    spend_today_sgd * 24
        / greatest((hour(requested_at) * 3600 + minute(requested_at) * 60 + second(requested_at)) / 3600, 0.1)
        AS projected_daily_sgd,
    CASE
        WHEN round(projected_daily_sgd, 6) >= 135 THEN 'HARD_STOP'
        WHEN round(projected_daily_sgd, 6) >= 108 THEN 'ALERT'
        ELSE 'ALLOW'
    END AS action
FROM assistant_requests
WINDOW so_far AS (PARTITION BY requested_at::DATE ORDER BY requested_at, request_id)
