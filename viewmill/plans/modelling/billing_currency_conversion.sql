WITH rates(currency, rate) AS (
    VALUES
        ('SGD', 1),
        ('MYR', 0.296),
        ('IDR', 0.000087),
        ('PHP', 0.024),
        ('THB', 0.037),
        ('VND', 0.000054),
        ('INR', 0.016)
)
SELECT
    subscription_id,
    currency,
    CASE
        WHEN rate IS NULL THEN 'unsupported_currency'
        WHEN amount_local IS NULL THEN 'missing_amount'
        ELSE 'ok'
    END AS status,
    amount_local * rate AS converted_sgd
FROM subscriptions
LEFT JOIN rates USING (currency)
