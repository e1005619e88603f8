WITH audiences AS (
    SELECT genre, list(DISTINCT user_id) AS viewers
    FROM watch_events
    JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL AND genre IS NOT NULL
    GROUP BY genre
)
SELECT
    a.genre AS genre_a,
    b.genre AS genre_b,
    len(list_intersect(a.viewers, b.viewers)) AS in_both,
    len(a.viewers) - in_both AS only_a,
    len(b.viewers) - in_both AS only_b,
    only_a + only_b + in_both AS in_either,
    only_a + only_b AS in_exactly_one,
    only_a = 0 AS a_within_b,
    only_b = 0 AS b_within_a
FROM audiences a
JOIN audiences b ON a.genre < b.genre
