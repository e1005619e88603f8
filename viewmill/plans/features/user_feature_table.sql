SELECT
    user_id,
    plan,
    country,
    round((DATE '2026-06-01' - signup_date) / 30.44, 1) AS tenure_months,
    (SELECT avg(watch_minutes) FROM watch_events e WHERE e.user_id = u.user_id) AS watch_minutes_avg,
    (SELECT count(*) FROM support_tickets t WHERE t.user_id = u.user_id) AS support_tickets,
    churned
FROM users u
