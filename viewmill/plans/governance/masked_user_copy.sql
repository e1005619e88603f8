SELECT
    user_id,
    'User_' || repeat('0', 4 - length(user_id::VARCHAR)) || user_id AS name,
    left(sha256(email), 10) || '@masked.test' AS email,
    country,
    '***MASKED***' AS language_pref,
    plan,
    signup_date,
    churned
FROM users
