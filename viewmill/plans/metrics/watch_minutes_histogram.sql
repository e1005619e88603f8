WITH bins AS (
    SELECT
        coalesce(genre, 'unknown') AS genre,
        floor(watch_minutes / 10)::BIGINT * 10 AS bin_start,
        count(*) AS sessions
    FROM watch_events
    LEFT JOIN movies USING (movie_id)
    WHERE watch_minutes IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    sessions / sum(sessions) OVER (PARTITION BY genre) AS share,
    sum(sessions) OVER (PARTITION BY genre ORDER BY bin_start)
        / sum(sessions) OVER (PARTITION BY genre) AS cumulative_share
FROM bins
