WITH stop_words AS (
    SELECT
        unnest(
            string_split(
                'a an the and of in to for on about with that this is it as their who where while before during', ' '
            )
        ) AS term
),
asked AS (
    SELECT request_id, term, count(*) AS n
    FROM (SELECT request_id, unnest(regexp_extract_all(lower(query_text), '[a-z0-9]+')) AS term FROM assistant_requests)
    ANTI JOIN stop_words USING (term)
    GROUP BY ALL
),
titled AS (
    SELECT movie_id, term, count(*) AS n
    FROM (
        SELECT movie_id, unnest(regexp_extract_all(lower(concat_ws(' ', title, description)), '[a-z0-9]+')) AS term
        FROM movies
    )
    ANTI JOIN stop_words USING (term)
    GROUP BY ALL
),
postings AS (
    SELECT
        movie_id,
        term,
        n AS tf,
        ln((SELECT count(*) + 1 FROM movies) / (count(*) OVER (PARTITION BY term) + 0.5)) AS rarity,
        sum(n) OVER (PARTITION BY movie_id) * (SELECT count(*) FROM movies) / sum(n) OVER () AS relative_length
    FROM titled
),
by_bm25 AS (
    SELECT
        request_id,
        movie_id,
        round(sum(n * rarity * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * relative_length))), 9) AS score,
        round(sum(rarity), 9) AS coverage,
        (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movie_id))::INTEGER AS place
    FROM asked
    JOIN postings USING (term)
    GROUP BY request_id, movie_id
)
SELECT
    request_id,
    movie_id,
    place AS bm25_rank,
    (row_number() OVER (PARTITION BY request_id ORDER BY coverage DESC, place))::INTEGER AS final_rank,
    score,
    coverage
FROM by_bm25
WHERE place <= 4
