WITH fitted AS (
    SELECT
        user_id,
        x,
        avg(x) OVER () AS mean,
        stddev_pop(x) OVER () AS deviation,
        min(x) OVER () AS low,
        max(x) OVER () - min(x) OVER () AS extent,
        quantile_cont(x, [1 / 4, 1 / 2, 3 / 4, 1 / 3, 2 / 3]) OVER () AS q
    FROM (SELECT user_id, watch_minutes_avg AS x FROM churn_samples)
)
SELECT
    user_id,
    round((x - mean) / coalesce(nullif(deviation, 0), 1), 9) AS standard,
    round((x - low) / coalesce(nullif(extent, 0), 1), 9) AS min_max,
    round((x - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1), 9) AS robust,
    CASE WHEN x >= 0 THEN round(ln(1 + x), 9) END AS log_scaled,
    1 + (x > round(low + extent / 3, 9))::INT + (x > round(low + extent * 2 / 3, 9))::INT AS width_bin,
    1 + (x > round(q[4], 9))::INT + (x > round(q[5], 9))::INT AS frequency_bin
FROM fitted
