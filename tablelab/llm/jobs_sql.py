"""DuckDB reference queries for the jobs in ``jobs`` that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
SELECT doc_id, first(doc_id) OVER (copies ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER copies AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS content
      FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
WINDOW copies AS (PARTITION BY content)
"""

PAGE_ARCHIVE = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (SELECT *, CASE WHEN strlen(payload) >= 100
                     THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS place,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS run
    FROM split),
repeats AS (
    SELECT doc_id, place, doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM windows),
judged AS (
    SELECT doc_id, place, word, bool_or(coalesce(repeated, false))
               OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM words LEFT JOIN repeats USING (doc_id, place))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
