WITH uses AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS term FROM documents
)
SELECT
    term,
    row_number() OVER (ORDER BY term) - 1 AS term_id,
    count(*) AS occurrences,
    count(DISTINCT doc_id) AS document_count,
    ln((SELECT count(*) + 1 FROM documents) / (count(DISTINCT doc_id) + 1)) + 1 AS idf
FROM uses
WHERE term NOT IN string_split(
    'a an the and of in to for on about with that this is it as their who where while before during', ' '
)
GROUP BY term
