WITH asked AS MATERIALIZED (
    SELECT request_id, access_levels, query_embedding::DOUBLE[] AS v
    FROM assistant_requests
    WHERE len(v) = 32 AND len(list_filter(v, lambda x: isfinite(x))) = 32 AND len(list_filter(v, lambda x: x <> 0)) > 0
), titles AS MATERIALIZED (
    SELECT movie_id, access_level, mean_stars, embedding::DOUBLE[] AS v
    FROM movies
    JOIN (SELECT movie_id, avg(stars) AS mean_stars FROM ratings WHERE stars BETWEEN 1 AND 5 GROUP BY 1) USING (movie_id)
    WHERE original_lang = 'en' AND mean_stars >= 4
      AND len(v) = 32 AND len(list_filter(v, lambda x: isfinite(x))) = 32 AND len(list_filter(v, lambda x: x <> 0)) > 0
), scored AS (
    SELECT
        request_id,
        movie_id,
        mean_stars,
        unnest(['cosine', 'inner_product']) AS metric,
        round(unnest([list_cosine_similarity(a.v, t.v), list_inner_product(a.v, t.v)]), 9) AS score
    FROM asked a JOIN titles t ON list_contains(access_levels, access_level)
)
SELECT
    request_id,
    metric,
    row_number() OVER (PARTITION BY request_id, metric ORDER BY score DESC, movie_id)::INTEGER AS hit_rank,
    movie_id,
    score,
    mean_stars
FROM scored
QUALIFY hit_rank <= 3
