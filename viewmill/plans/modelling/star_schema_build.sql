SELECT
    event_id,
    md5(u.user_id::VARCHAR) AS user_key,
    md5(m.movie_id::VARCHAR) AS movie_key,
    CASE
        WHEN year(watch_started) BETWEEN 2020 AND 2026 THEN (watch_started::DATE - DATE '2019-12-31')::INTEGER
    END AS date_key,
    CASE trim(device, ' ')
        WHEN 'Mobile' THEN 1
        WHEN 'TV' THEN 2
        WHEN 'Tablet' THEN 3
        WHEN 'Web' THEN 4
    END AS device_key,
    CASE WHEN watch_minutes >= 0 THEN least(watch_minutes, 300) END AS watch_minutes,
    completed AS completed_flag,
    upper(e.country) AS event_country,
    (
        CASE
            WHEN completed AND lower(trim(plan, ' ')) = 'premium' THEN 0.43
            WHEN completed AND lower(trim(plan, ' ')) = 'basic' THEN 0.2967
            ELSE 0
        END
    )::DOUBLE AS revenue_attributed_sgd
FROM watch_events e
LEFT JOIN users u ON u.user_id = e.user_id
LEFT JOIN movies m ON m.movie_id = e.movie_id
