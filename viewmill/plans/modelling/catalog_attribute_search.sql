WITH documents AS (
    SELECT movie_id, CASE WHEN json_valid(attributes) THEN attributes END AS document FROM movies
),
typed AS (
    SELECT
        movie_id,
        CASE
            WHEN json_type(document, '$.price_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(document ->> '$.price_usd' AS DOUBLE)
        END AS price_usd,
        CASE WHEN json_type(document, '$.category') = 'VARCHAR' THEN document ->> '$.category' END AS category,
        CASE WHEN json_type(document, '$.studio.name') = 'VARCHAR' THEN document ->> '$.studio.name' END AS studio_name,
        CASE
            WHEN json_type(document, '$.episodes') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND try_cast(document ->> '$.episodes' AS DOUBLE) % 1 = 0
                THEN try_cast(document ->> '$.episodes' AS BIGINT)
        END AS episodes,
        CASE
            WHEN json_type(document, '$.formats') = 'ARRAY' THEN json_array_length(document, '$.formats')::INTEGER
        END AS format_count
    FROM documents
)
SELECT * FROM typed WHERE price_usd < 20
