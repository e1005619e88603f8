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
additions AS (
    SELECT
        request_id,
        'rewrite' AS variant,
        n,
        CASE term
            WHEN 'scary' THEN 'thriller suspense'
            WHEN 'hacker' THEN 'hacker cybercrime'
            WHEN 'funny' THEN 'comedy'
            WHEN 'sad' THEN 'tragic drama'
            ELSE term
        END AS phrase
    FROM asked
    UNION ALL
    SELECT
        request_id,
        'themes',
        n,
        term || CASE term
            WHEN 'rainy' THEN ' monsoon rain love story tender couple'
            WHEN 'hacker' THEN ' cybercrime security breach unit'
            WHEN 'courtroom' THEN ' trial verdict justice inheritance'
            ELSE ''
        END
    FROM asked
    UNION ALL
    SELECT request_id, 'themes', 1, 'film' FROM assistant_requests WHERE query_text IS NOT NULL
),
expanded AS (
    SELECT request_id, variant, term, sum(n) AS n
    FROM (SELECT *, unnest(string_split(phrase, ' ')) AS term FROM additions)
    GROUP BY ALL
),
described AS (
    SELECT movie_id, term, count(*) AS n
    FROM (SELECT movie_id, unnest(regexp_extract_all(lower(description), '[a-z0-9]+')) AS term FROM movies)
    ANTI JOIN stop_words USING (term)
    GROUP BY ALL
),
idf AS (
    SELECT term, ln((SELECT count(*) + 1 FROM movies) / (count(*) + 1)) + 1 AS idf
    FROM described
    GROUP BY term
),
by_cosine AS (
    SELECT
        request_id,
        variant,
        movie_id,
        round(sum(q.weight * d.weight), 9) AS score,
        (row_number() OVER (PARTITION BY request_id, variant ORDER BY score DESC, movie_id))::INTEGER AS place
    FROM (
        SELECT *, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY request_id, variant)) AS weight
        FROM expanded
        JOIN idf USING (term)
    ) q
    JOIN (
        SELECT *, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY movie_id)) AS weight
        FROM described
        JOIN idf USING (term)
    ) d USING (term)
    GROUP BY request_id, variant, movie_id
)
SELECT request_id, variant, place AS hit_rank, movie_id, score FROM by_cosine WHERE place <= 3
