"""Straightforward DuckDB reference SQL that defines the expected results of some of the queries."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_WHITESPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

EXACT_DUPLICATES = r"""
WITH plain AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM plain WINDOW same AS (PARTITION BY text)
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC}) AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC}) AS words FROM benchmark),
patterns AS (
    SELECT item_id, width, words[place : place + width - 1] AS run
    FROM (SELECT *, least(len(words), 10) AS width,
                 unnest(range(1, greatest(len(words) - 8, 2))) AS place
          FROM items WHERE len(words) > 0)),
runs AS (
    SELECT doc_id, place, words[place : place + width - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place
          FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM patterns)) AS width
                FROM texts))),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM runs JOIN patterns USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE}) AS words FROM documents),
words AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts),
runs AS (
    SELECT *,
           CASE WHEN count(*) OVER ahead = 50 THEN md5(string_agg(word, ' ') OVER ahead) END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
repeats AS (
    SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeated
    FROM runs),
judged AS (
    SELECT *,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
