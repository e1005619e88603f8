WITH posters AS (
    SELECT movie_id, poster.*
    FROM movies
    WHERE poster.height > 0 AND poster.width > 0 AND len(poster.pixels) = poster.height::BIGINT * poster.width
        AND list_count(poster.pixels) = len(poster.pixels)
),
places AS (
    SELECT
        *,
        least(greatest((i // 32 + 0.5) * height / 32 - 0.5, 0), height - 1) AS y,
        least(greatest((i % 32 + 0.5) * width / 32 - 0.5, 0), width - 1) AS x
    FROM (SELECT *, unnest(range(1024)) AS i FROM posters)
),
levels AS (
    SELECT
        movie_id,
        i,
        unnest([false, true]) AS mirrored,
        (1 - y % 1) * (
            (1 - x % 1) * pixels[(floor(y) * width + floor(x))::INT + 1]
                + x % 1 * pixels[(floor(y) * width + ceil(x))::INT + 1]
        )
            + y % 1 * (
                (1 - x % 1) * pixels[(ceil(y) * width + floor(x))::INT + 1]
                    + x % 1 * pixels[(ceil(y) * width + ceil(x))::INT + 1]
            ) AS level
    FROM places
)
SELECT
    movie_id,
    mirrored,
    list(round(level / 127.5 - 1, 9) ORDER BY i // 32, CASE WHEN mirrored THEN -i ELSE i END) AS pixels
FROM levels
GROUP BY ALL
