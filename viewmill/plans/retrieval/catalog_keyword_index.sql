WITH stop_words AS (
    SELECT
        unnest(
            string_split(
                'a an the and of in to for on about with that this is it as their who where while before during', ' '
            )
        ) AS term
),
texts AS (
    SELECT 'tfidf' AS index_name, movie_id, description AS text FROM movies
    UNION ALL
    SELECT 'bm25', movie_id, concat_ws(' ', title, description) FROM movies
),
counted AS (
    SELECT
        index_name,
        term,
        movie_id,
        count(*) AS tf,
        count(*) OVER (PARTITION BY index_name, term) AS df,
        sum(count(*)) OVER (PARTITION BY index_name, movie_id) AS length,
        sum(count(*)) OVER (PARTITION BY index_name) AS all_lengths,
        (SELECT count(*) FROM movies) AS n
    FROM (SELECT index_name, movie_id, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS term FROM texts)
    ANTI JOIN stop_words USING (term)
    GROUP BY index_name, term, movie_id
),
weighted AS (
    SELECT
        *,
        tf * (ln((n + 1) / (df + 1)) + 1) AS tfidf,
        ln((n + 1) / (df + 0.5)) * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * length * n / all_lengths)) AS bm25
    FROM counted
)
SELECT
    index_name,
    term,
    movie_id,
    tf AS term_count,
    df AS document_count,
    if(index_name = 'bm25', bm25, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY index_name, movie_id))) AS weight
FROM weighted
