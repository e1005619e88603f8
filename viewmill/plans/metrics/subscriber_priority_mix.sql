SELECT
    CASE upper(trim(country, ' '))
        WHEN 'SG' THEN 'Singapore'
        WHEN 'MY' THEN 'Malaysia'
        WHEN 'ID' THEN 'Indonesia'
        WHEN 'PH' THEN 'Philippines'
        WHEN 'TH' THEN 'Thailand'
        WHEN 'VN' THEN 'Vietnam'
        WHEN 'IN' THEN 'India'
        ELSE 'unknown'
    END AS market,
    CASE
        WHEN churned THEN 'Lost'
        WHEN lower(trim(plan, ' ')) = 'premium' THEN 'VIP'
        WHEN lower(trim(plan, ' ')) = 'basic' THEN 'Core'
        WHEN lower(trim(plan, ' ')) = 'free' THEN 'Free Tier'
        ELSE 'unknown'
    END AS priority,
    count(*) AS users,
    count(*) / sum(count(*)) OVER () AS share
FROM users
GROUP BY 1, 2
