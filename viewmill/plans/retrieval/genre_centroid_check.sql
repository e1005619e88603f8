WITH usable AS MATERIALIZED (
    SELECT movie_id, genre, embedding::DOUBLE[] AS v
    FROM movies
    WHERE genre IS NOT NULL AND len(v) = 32 AND len(list_filter(v, lambda x: isfinite(x))) = 32
        AND len(list_filter(v, lambda x: x <> 0)) > 0
),
titles AS (
    SELECT movie_id, genre, list_transform(v, lambda x: x / sqrt(list_dot_product(v, v))) AS direction
    FROM usable
),
centres AS (
    SELECT genre AS other, list(mean ORDER BY axis) AS centre
    FROM (
        SELECT genre, axis, avg(direction[axis]) AS mean
        FROM (SELECT *, unnest(range(1, 33)) AS axis FROM titles)
        GROUP BY ALL
    )
    GROUP BY genre
),
compared AS (
    SELECT *, list_cosine_similarity(direction, centre) AS similarity FROM titles, centres
)
SELECT
    movie_id,
    genre,
    max(similarity) FILTER (other = genre) AS own_similarity,
    max(list_distance(direction, centre)) FILTER (other = genre) AS own_distance,
    first(other ORDER BY similarity DESC, other) AS nearest_genre,
    max(similarity) AS nearest_similarity
FROM compared
GROUP BY movie_id, genre
