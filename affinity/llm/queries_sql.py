"""DuckDB SQL for the corpus query columns that can be derived from the input tables alone."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

WORDS_PER_DOCUMENT_AND_SOURCE = r"""
    SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
    FROM (
        SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
        FROM documents
    )
"""

BASE_LICENSE_PHRASES = rf"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ), runs AS (
        SELECT doc_id, generate_subscripts(words, 1) - 1 AS place,
               concat_ws(' ', unnest(words), unnest(words[2:]), unnest(words[3:]),
                         unnest(words[4:])) || ' ' AS run
        FROM texts
    ), places AS (
        SELECT doc_id, place, CASE
            WHEN run LIKE 'gnu general public license %' THEN 'gpl'
            WHEN run LIKE 'apache license %' THEN 'apache'
            WHEN run LIKE 'cc by %' THEN 'cc-by'
            WHEN run LIKE 'mit license %' THEN 'mit'
        END AS label
        FROM runs WHERE label IS NOT NULL
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
           min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""
