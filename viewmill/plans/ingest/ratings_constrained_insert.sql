WITH checked AS (
    SELECT
        *,
        CASE
            WHEN user_id IS NULL OR movie_id IS NULL OR stars IS NULL THEN 'null_field'
            WHEN stars NOT BETWEEN 1 AND 5 THEN 'bad_stars'
            WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
        END AS broken_rule
    FROM ratings
),
judged AS (
    SELECT
        *,
        coalesce(
            broken_rule,
            CASE
                WHEN rating_id = min(rating_id) OVER (PARTITION BY user_id, movie_id, broken_rule) THEN 'inserted'
                ELSE 'duplicate'
            END
        ) AS outcome
    FROM checked
)
SELECT rating_id, outcome, CASE WHEN outcome = 'inserted' THEN coalesce(rating_date, DATE '2025-07-01') END AS rated_on
FROM judged
