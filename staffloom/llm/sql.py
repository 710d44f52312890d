"""DuckDB reference SQL defining the expected results of the exact corpus queries."""

LINE_DEDUP = r"""
WITH parts AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM parts
), keyed AS (
    SELECT *, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS bare FROM lines
), judged AS (
    SELECT *, bare IN (
        SELECT bare FROM keyed WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 5
    ) AS removed
    FROM keyed
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT removed), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines,
       rebuilt.text
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, word, position,
           passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM windows
), covered AS (
    SELECT *,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
