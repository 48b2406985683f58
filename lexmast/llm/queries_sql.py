"""Brute-force DuckDB SQL reference implementations of some of the ``queries``, used in tests."""

from string import ascii_lowercase, ascii_uppercase


def _words(pattern: str) -> str:
    lowercase_text = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercase_text}, '{pattern}')"


def _shingles_sql(size: int) -> str:
    """Build SQL for the ``size``-word shingles of ``words``; a shorter list is a single shingle."""
    starts = f"range(1, greatest(len(words) - {size - 1}, sign(len(words))) + 1)"
    return f"[array_to_string(words[i:i + {size - 1}], ' ') FOR i IN {starts}]"


# Transitive closure of ``links``, which must contain each edge in both directions.
_REACHED = """reached(node, other) AS (
    SELECT * FROM links
    UNION SELECT r.node, l.other FROM reached r JOIN links l ON l.node = r.other)"""

_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_BARE_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
sets AS (
    SELECT doc_id, list_distinct({_shingles_sql(5)}) AS shingles, len(shingles) AS n_shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)),
members AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS node, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))),
{_REACHED}
SELECT doc_id, n_shingles, least(doc_id, min(other)) AS component_id, component_id = doc_id AS kept
FROM sets LEFT JOIN reached ON node = doc_id GROUP BY doc_id, n_shingles
"""

EMBEDDING_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END),
{_REACHED}
SELECT vec_id, (SELECT count(*) FROM links WHERE node = vec_id) AS n_links,
       least(vec_id, min(other)) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN reached ON node = vec_id GROUP BY vec_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_BARE_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 13) AS size, unnest({_shingles_sql(13)}) AS phrase
    FROM (SELECT item_id, {_BARE_WORDS} AS words FROM benchmark)),
passages AS (
    SELECT doc_id, unnest([{{start: i, phrase: array_to_string(words[i:i + size - 1], ' ')}}
                           FOR i IN range(1, len(words) - size + 2)], recursive := true)
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place
    FROM passages JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
