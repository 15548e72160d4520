WITH split AS (
    SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split)
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS is_boilerplate FROM lines
)
SELECT
    doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') AS text,
    count(*) AS n_lines,
    count(*) FILTER (is_boilerplate) AS n_removed
FROM judged
GROUP BY doc_id
