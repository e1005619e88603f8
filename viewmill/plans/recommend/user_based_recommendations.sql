WITH rated AS (
    SELECT user_id, movie_id, arg_max(stars, rating_id) AS given
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND stars BETWEEN 1 AND 5
    GROUP BY ALL
),
scaled AS (
    SELECT *, given / sqrt(sum(given * given) OVER (PARTITION BY user_id)) AS weight FROM rated
),
peers AS (
    SELECT a.user_id, b.user_id AS peer
    FROM scaled a
    JOIN scaled b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id
    QUALIFY row_number() OVER (PARTITION BY a.user_id ORDER BY round(sum(a.weight * b.weight), 9) DESC, b.user_id) <= 2
),
suggested AS (
    SELECT p.user_id, movie_id, avg(given) AS predicted_stars
    FROM peers p
    JOIN rated r ON r.user_id = peer
    GROUP BY ALL
)
SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY predicted_stars DESC, movie_id))::INTEGER AS pick_rank,
    movie_id,
    predicted_stars
FROM suggested
ANTI JOIN rated USING (user_id, movie_id)
QUALIFY pick_rank <= 3
