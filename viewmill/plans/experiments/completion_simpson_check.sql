WITH strata AS (
    SELECT
        coalesce(device, 'All') AS stratum,
        count(*) FILTER (plan = 'Premium') AS premium_sessions,
        count(*) FILTER (plan = 'Basic') AS basic_sessions,
        avg(completed::INT) FILTER (plan = 'Premium') AS premium_rate,
        avg(completed::INT) FILTER (plan = 'Basic') AS basic_rate,
        premium_rate - basic_rate AS gap
    FROM watch_events
    JOIN users USING (user_id)
    WHERE completed IS NOT NULL AND device IN ('Mobile', 'TV', 'Tablet', 'Web') AND plan IN ('Premium', 'Basic')
    GROUP BY ROLLUP (device)
    HAVING count(*) > 0
),
compared AS (
    SELECT *, (gap * (SELECT gap FROM strata WHERE stratum = 'All') < 0) IS TRUE AS reversed FROM strata
)
SELECT *, (SELECT bool_and(reversed) FROM compared WHERE stratum <> 'All' AND gap IS NOT NULL) IS TRUE AS paradox
FROM compared
