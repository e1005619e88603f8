WITH points AS (
    SELECT genre, runtime_min::HUGEINT AS x, watch_minutes::HUGEINT AS y
    FROM watch_events
    JOIN movies USING (movie_id)
    WHERE watch_minutes BETWEEN 1 AND 300 AND genre IS NOT NULL AND runtime_min IS NOT NULL
),
lines AS (
    SELECT
        genre,
        avg(x) AS mean_x,
        avg(y) AS mean_y,
        nullif(var_pop(y), 0) AS spread,
        covar_pop(x, y) / nullif(var_pop(x), 0) AS b,
        CASE
            WHEN count(*) * sum(x * y) <> sum(x) * sum(y)
                THEN tan(atan2(2 * covar_pop(x, y), var_pop(x) - var_pop(y)) / 2)
        END AS d
    FROM points
    GROUP BY genre
),
residuals AS (
    SELECT *, y - mean_y - b * (x - mean_x) AS r FROM points JOIN lines USING (genre)
)
SELECT
    genre,
    count(*) AS sessions,
    round(b, 9) AS slope,
    round(mean_y - b * mean_x, 9) AS intercept,
    round(avg(abs(r)), 9) AS mae,
    round(sqrt(avg(r * r)), 9) AS rmse,
    round(1 - avg(r * r) / spread, 9) AS r2,
    round(d, 9) AS deming_slope,
    round(mean_y - d * mean_x, 9) AS deming_intercept
FROM residuals
GROUP BY genre, mean_x, mean_y, spread, b, d
