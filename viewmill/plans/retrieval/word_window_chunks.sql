WITH pieces AS (
    SELECT doc_id, regexp_extract_all(text, '[^\s\v\x85\pZ]+') AS words FROM documents
),
windows AS (
    SELECT
        doc_id,
        unnest(range(0, len(words), 9)) AS start,
        unnest(list_transform(range(0, len(words), 9), lambda s: words[s + 1:s + 12])) AS chunk
    FROM pieces
)
SELECT
    doc_id,
    (start // 9)::INTEGER AS chunk_index,
    array_to_string(chunk, ' ') AS chunk_text,
    len(chunk)::INTEGER AS word_count
FROM windows
