WITH staged AS (
    SELECT
        * REPLACE (
            array_to_string(
                list_transform(string_split(trim(plan, ' '), ' '), lambda word: upper(word[1]) || lower(word[2:])), ' '
            ) AS plan
        )
    FROM users
)
SELECT
    user_id,
    md5(user_id::VARCHAR) AS user_key,
    trim(name, ' ') AS user_name,
    lower(trim(email, ' ')) AS email,
    upper(trim(country, ' ')) AS country,
    lower(trim(language_pref, ' ')) AS language_pref,
    plan,
    (CASE plan WHEN 'Premium' THEN 12.90 WHEN 'Basic' THEN 8.90 ELSE 0 END)::DOUBLE AS monthly_revenue_sgd,
    signup_date,
    (DATE '2025-07-01' - signup_date)::INTEGER AS tenure_days,
    churned AS is_churned
FROM staged
