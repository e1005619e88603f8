WITH matched AS (
    SELECT
        ticket_id,
        category,
        list_filter(
            [
                'charge', 'billing', 'refund', 'payment', 'price', 'buffer', 'crash', 'lag', 'slow', 'quality', 'login',
                'password', 'account', 'access'
            ],
            lambda word: contains(lower(description), word)
        )[1] AS keyword
    FROM support_tickets
)
SELECT
    ticket_id,
    category,
    CASE
        WHEN keyword IS NULL THEN 'features'
        WHEN keyword IN ('charge', 'billing', 'refund', 'payment', 'price') THEN 'billing'
        WHEN keyword IN ('login', 'password', 'account', 'access') THEN 'account'
        ELSE 'technical'
    END AS route,
    keyword
FROM matched
