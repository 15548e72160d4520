WITH bare AS (
    SELECT doc_id, length(text) AS written, coalesce(array_to_string(words, ''), '') AS letters FROM (${document_words})
)
SELECT
    doc_id,
    first_value(doc_id) OVER (PARTITION BY letters ORDER BY written DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY letters) AS group_size,
    doc_id = keep_id AS kept,
    sha256(letters) AS text_sha256
FROM bare
