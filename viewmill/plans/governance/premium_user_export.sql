SELECT user_id, name, country, signup_date FROM users WHERE plan = 'Premium' AND NOT churned
