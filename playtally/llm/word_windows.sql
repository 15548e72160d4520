-- For each word of each document, its `place` from 1 and the window of up to five words that it begins.
SELECT
    doc_id,
    place,
    n_words,
    concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w) AS five
FROM (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place
    FROM (${document_words})
)
WINDOW w AS (PARTITION BY doc_id ORDER BY place)
