"""DuckDB reference SQL for the corpus queries. Assumes that table ids are unique and non-null."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+')"
_BARE_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _shingles_sql(width: int) -> str:
    """Build the SQL for all ``width``-word shingles of ``words``. A shorter list yields a single shingle."""
    starts = f"range(greatest(len(words) - {width}, 0) + 1)"
    return f"[array_to_string(words[i + 1 : i + {width}], ' ') FOR i IN {starts}]"


NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest({_shingles_sql(3)}) AS shingle
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents) WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, count(*) AS component_size, min(other) = doc_id AS kept
FROM reached GROUP BY doc_id"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_BARE_WORDS} AS words FROM documents
), windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, least(len(words), 10) AS width, unnest({_shingles_sql(10)}) AS run
    FROM (SELECT item_id, {_BARE_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), runs AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words))]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

# The language-model score columns that can be derived from exact counts. The caller must register a crc32 function.
UNIGRAM_BASELINE = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out, unnest({_WORDS} || [' ']) AS token FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (SELECT sum(seen) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""
