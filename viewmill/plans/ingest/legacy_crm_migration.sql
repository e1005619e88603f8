-- Letters outside ASCII become '_', so that \b treats them as parts of words.
WITH cleaned AS (
    SELECT
        id,
        lower(trim(regexp_replace(coalesce(email, ''), '[\s\v\x85\pZ]+', ' ', 'g'))) AS email,
        trim(regexp_replace(coalesce(name, ''), '[\s\v\x85\pZ]+', ' ', 'g')) AS spaced_name,
        regexp_replace(
            regexp_replace(coalesce(notes, ''), '[\s\v\x85\pZ]+', ' ', 'g'), '[^\PL\x00-\x7f]', '_', 'g'
        ) AS notes
    FROM legacy_contacts
),
parsed AS (
    SELECT
        id,
        email,
        coalesce(
            array_to_string(
                list_transform(
                    range(1, length(spaced_name) + 1),
                    lambda i: CASE
                        WHEN i > 1 AND regexp_matches(spaced_name[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]')
                            THEN lower(spaced_name[i])
                        ELSE upper(spaced_name[i])
                    END
                ),
                ''
            ),
            ''
        ) AS name,
        CASE lower(regexp_extract(notes, '(?i)\b(premium|basic|free)\b'))
            WHEN 'premium' THEN 'Premium'
            WHEN 'basic' THEN 'Basic'
            WHEN 'free' THEN 'Free'
        END AS plan,
        try_cast(regexp_extract(notes, '\b(\d{2,5}) ?(INR|inr)\b', 1) AS INTEGER) AS amount_inr,
        coalesce(
            try_strptime(regexp_extract(notes, '\b\d\d/\d\d/\d{4}\b'), '%d/%m/%Y'),
            try_strptime(regexp_extract(notes, '\b\d{4}-\d\d-\d\d\b'), '%Y-%m-%d'),
            try_strptime(regexp_extract(notes, '\b[A-Z][a-z][a-z] \d\d? \d{4}\b'), '%b %d %Y')
        )::DATE AS signed_date
    FROM cleaned
),
counted AS (
    SELECT *, (plan IS NOT NULL)::INT + (amount_inr IS NOT NULL)::INT + (signed_date IS NOT NULL)::INT AS found
    FROM parsed
)
SELECT
    id,
    CASE
        WHEN NOT contains(email, '@') THEN 'no_email'
        WHEN found = 0 THEN 'no_fields'
        WHEN row_number() OVER (PARTITION BY email ORDER BY found DESC, id) = 1 THEN 'kept'
        ELSE 'duplicate'
    END AS outcome,
    email,
    name,
    plan,
    amount_inr,
    signed_date
FROM counted
