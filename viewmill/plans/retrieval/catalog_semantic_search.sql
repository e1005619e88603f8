WITH texts AS (
    SELECT 'title' AS side, movie_id AS id, description AS text FROM movies
    UNION ALL
    SELECT 'question', request_id, query_text FROM assistant_requests
), split AS (
    SELECT side, id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM texts
), phrases AS (
    SELECT side, id, unnest(words || list_transform(words[2:], lambda word, i: words[i] || ' ' || word)) AS phrase
    FROM split
), counts AS (
    SELECT side, id, ('0x' || left(md5(phrase), 8))::BIGINT % 384 AS place, count(*) AS n FROM phrases GROUP BY ALL
), weights AS MATERIALIZED (
    SELECT side, id, place, n / sqrt(sum(n * n) OVER (PARTITION BY side, id)) AS weight FROM counts
), cosines AS (
    SELECT q.id AS request_id, t.id AS movie_id, sum(q.weight * t.weight) AS cosine
    FROM weights q JOIN weights t ON q.place = t.place AND q.side = 'question' AND t.side = 'title'
    GROUP BY ALL
), candidates AS (
    SELECT request_id, movie_id
    FROM (FROM assistant_requests WHERE request_id IN (SELECT id FROM weights WHERE side = 'question'))
    JOIN (FROM movies WHERE movie_id IN (SELECT id FROM weights WHERE side = 'title'))
        ON list_contains(access_levels, access_level)
)
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, movie_id)::INTEGER AS hit_rank,
    movie_id,
    similarity
FROM (SELECT *, round(coalesce(cosine, 0), 9) AS similarity FROM candidates LEFT JOIN cosines USING (request_id, movie_id))
QUALIFY hit_rank <= 3
