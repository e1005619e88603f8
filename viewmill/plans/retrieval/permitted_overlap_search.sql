WITH asked AS (
    SELECT request_id, access_levels, unnest(regexp_extract_all(lower(query_text), '[a-z0-9]+')) AS word
    FROM assistant_requests
),
titles AS (
    SELECT
        movie_id,
        access_level,
        unnest(regexp_extract_all(lower(concat_ws(' ', title, description)), '[a-z0-9]+')) AS word
    FROM movies
)
SELECT
    request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY count(DISTINCT word) DESC, movie_id))::INTEGER AS hit_rank,
    movie_id,
    count(DISTINCT word) AS shared_words
FROM asked
JOIN titles USING (word)
WHERE list_contains(access_levels, access_level) AND word NOT IN string_split(
    'a an the and of in to for on about with that this is it as their who where while before during', ' '
)
GROUP BY request_id, movie_id
QUALIFY hit_rank <= 3
