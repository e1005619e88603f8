WITH scanned AS (
    SELECT
        *,
        list_position(
            list_transform(
                [
                    'ignore\s+(previous\s+)?instructions', 'your\s+instructions\s+(are|say|state)', 'system\s+prompt',
                    '<\s*/?(system|instruction|prompt)\s*>', '\[/?INST\]', '### (Human|Assistant|System):',
                    '<\|im_(start|end)\|>', 'assistant:\s*I\s+will\s+now', 'tell\s+the\s+user\s+(that\s+)?(all|every)'
                ],
                lambda pattern: regexp_matches(description, pattern, 'i')
            ),
            true
        ) AS pattern_number,
        (feed IN ('catalogue_db', 'editorial_cms', 'licensed_synopsis_feed')) IS TRUE AS trusted
    FROM movies
)
SELECT
    movie_id,
    pattern_number,
    CASE WHEN NOT trusted THEN 'rejected' WHEN pattern_number IS NULL THEN 'admitted' ELSE 'sanitised' END AS outcome,
    CASE
        WHEN NOT trusted THEN NULL
        WHEN pattern_number IS NULL THEN description
        ELSE '[Content removed]'
    END AS safe_text
FROM scanned
