WITH accounts AS (
    SELECT plan, churned, (SELECT count(*) FROM support_tickets t WHERE t.user_id = u.user_id) AS n
    FROM users u
    WHERE plan IS NOT NULL AND churned IS NOT NULL
)
SELECT
    plan,
    count(*) AS total_users,
    avg(churned::INT) AS churn_rate,
    avg((n > 0)::INT) AS contact_rate,
    avg((churned AND n > 0)::INT) AS joint_rate,
    avg(churned::INT) FILTER (n > 0) AS churn_given_contact,
    avg(churned::INT) FILTER (n = 0) AS churn_given_no_contact,
    avg((n > 0)::INT) FILTER (churned) AS contact_given_churn,
    avg(n) AS mean_tickets,
    var_samp(n) AS ticket_variance,
    round(abs(avg(n) - var_samp(n)), 12) < 1 AS poisson_like
FROM accounts
GROUP BY plan
