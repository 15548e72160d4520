-- Each document with its text, null as empty, and the list of its words.
SELECT
    * REPLACE (coalesce(text, '') AS text),
    regexp_extract_all(coalesce(documents.text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
