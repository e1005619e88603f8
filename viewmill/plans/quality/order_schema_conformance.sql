WITH cells AS (
    SELECT
        seq,
        unnest(['order_id', 'user_id', 'amount_local']) AS column_name,
        regexp_replace(unnest([order_id, user_id, amount_local]), '^[\s\v]+|[\s\v]+$', '', 'g') AS text
    FROM order_feed
),
judged AS (
    SELECT
        *,
        CASE
            WHEN declared_type = 'bigint'
                THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
            ELSE regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE))
        END IS TRUE AS fits
    FROM (
        VALUES ('order_id', 'bigint'), ('user_id', 'bigint'), ('amount_local', 'double')
    ) declared(column_name, declared_type)
    LEFT JOIN cells USING (column_name)
),
counts AS (
    SELECT
        column_name,
        declared_type,
        count(seq) - count(text) AS null_values,
        count(text) FILTER (fits) AS cast_values,
        count(text) FILTER (NOT fits) AS failed_values,
        min(seq) FILTER (NOT fits AND text IS NOT NULL) AS first_failed_seq
    FROM judged
    GROUP BY ALL
)
SELECT *, max(failed_values) OVER () = 0 AS table_conforms FROM counts
