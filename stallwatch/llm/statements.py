"""DuckDB SQL reference implementations of three queries, used by tests to verify results. Not designed to scale."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
       text_sha256
FROM (SELECT doc_id, sha256({_LOWER_TEXT}) AS text_sha256 FROM documents)
WINDOW equal AS (PARTITION BY text_sha256)
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM items, unnest(range(1, len(words) - width + 2)) AS places(place)
    WHERE width > 0
), stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM stretches JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)]
    ) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
