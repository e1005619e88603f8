WITH titles AS (
    SELECT movie_id, genre, title, count(*) AS views, sum(watch_minutes)::BIGINT AS total_minutes
    FROM watch_events
    JOIN movies USING (movie_id)
    WHERE watch_minutes IS NOT NULL AND genre IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT
    *,
    (rank() OVER (PARTITION BY genre ORDER BY total_minutes DESC))::INTEGER AS genre_rank,
    total_minutes / nullif(sum(total_minutes) OVER (PARTITION BY genre), 0) AS genre_share,
    total_minutes - avg(total_minutes) OVER (PARTITION BY genre) AS gap_to_mean
FROM titles
QUALIFY genre_rank <= 3
