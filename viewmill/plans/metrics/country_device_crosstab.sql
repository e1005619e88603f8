WITH sessions AS (
    SELECT coalesce(country, 'unknown') AS market, device FROM watch_events
)
SELECT
    coalesce(market, 'All') AS country,
    market IS NULL AS is_total,
    count(*) FILTER (device = 'Mobile') AS mobile,
    count(*) FILTER (device = 'TV') AS tv,
    count(*) FILTER (device = 'Tablet') AS tablet,
    count(*) FILTER (device = 'Web') AS web,
    count(*) - mobile - tv - tablet - web AS other_device,
    count(*) AS sessions,
    mobile / nullif(count(*), 0) AS mobile_share,
    tv / nullif(count(*), 0) AS tv_share,
    tablet / nullif(count(*), 0) AS tablet_share,
    web / nullif(count(*), 0) AS web_share
FROM sessions
GROUP BY ROLLUP (market)
