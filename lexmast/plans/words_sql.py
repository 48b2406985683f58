"""DuckDB SQL equivalents of the queries in ``words``."""

from lexmast.plans.inputs_sql import to_utc, snap_to_zero, words

_BOOK_WORDS = f"(SELECT *, unnest({words('line')}) AS word FROM book_lines)"
_DOCUMENT_WORDS = (
    f"(SELECT doc_id, lang, unnest({words('text')}) AS word FROM documents)"
)
_BOOK_COUNTS = (
    f"(SELECT book_id, word, count(*) AS count FROM {_BOOK_WORDS} GROUP BY ALL)"
)

TOKENIZE = f"""
SELECT book_id, line_no, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT *, {words("line")} AS words FROM book_lines)
"""

WORD_COUNT = f"SELECT word, count(*) AS count FROM {_BOOK_WORDS} GROUP BY word"

# DuckDB's lower() omits two Unicode special casing rules: dotted İ and final sigma.
WORD_COUNT_UNICODE = r"""
WITH lowered AS (
    SELECT lower(regexp_replace(replace(line, 'İ', 'i' || chr(775)),
                                '(\p{L}\p{M}*)Σ(\P{L}|$)', '\1ς\2', 'g')) AS line
    FROM book_lines)
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(nfc_normalize(line), '[\p{L}\p{M}]+')) AS word FROM lowered)
GROUP BY word
"""

TOP_WORDS = f"""
SELECT (row_number() OVER ranking)::INT AS place, word, count,
       count / sum(count) OVER () AS share, sum(count) OVER ranking / sum(count) OVER () AS covered
FROM ({WORD_COUNT})
WINDOW ranking AS (ORDER BY count DESC, word)
QUALIFY place <= 1000
"""

WORD_FREQUENCY_SPECTRUM = f"""
SELECT frequency, n_words, (sum(n_words) OVER at_least)::BIGINT AS n_words_at_least,
       sum(frequency * n_words) OVER at_least / sum(frequency * n_words) OVER () AS covered
FROM (SELECT count AS frequency, count(*) AS n_words FROM ({WORD_COUNT}) GROUP BY ALL)
WINDOW at_least AS (ORDER BY frequency DESC)
"""

TOP_WORDS_BY_LANGUAGE = f"""
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word))::INT AS place,
       word, count(*) AS count, count(DISTINCT doc_id) AS n_docs
FROM {_DOCUMENT_WORDS}
GROUP BY lang, word
QUALIFY place <= 20
"""

WORD_ZIPF_FIT = f"""
SELECT lang, count(*) AS n_distinct,
       CASE WHEN min(y) < max(y) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(y) < max(y) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (SELECT lang, ln(count(*)) AS y,
             ln(row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)) AS x
      FROM {_DOCUMENT_WORDS} GROUP BY lang, word)
GROUP BY lang
"""

WORD_COUNT_COMPARE = f"""
WITH counts AS (
    SELECT word, coalesce(b.count, 0) AS book_count, coalesce(d.count, 0) AS doc_count
    FROM ({WORD_COUNT}) b
    FULL JOIN (SELECT word, count(*) AS count FROM {_DOCUMENT_WORDS} GROUP BY word) d USING (word))
SELECT *, ((book_count + 1) / (sum(book_count) OVER () + count(*) OVER ()))
          / ((doc_count + 1) / (sum(doc_count) OVER () + count(*) OVER ())) AS ratio
FROM counts
"""

WORD_COUNTS_BY_BOOK = f"""
SELECT *, count / sum(count) OVER (PARTITION BY book_id) AS share FROM {_BOOK_COUNTS}
"""

BOOK_VOCABULARY_PROFILE = f"""
SELECT book_id, n_lines, coalesce(sum(count), 0)::BIGINT AS n_words, count(word) AS n_distinct,
       count(*) FILTER (count = 1) AS n_once, first(word ORDER BY count DESC, word) AS top_word,
       sum(count * length(word)) / sum(count) AS mean_length
FROM (SELECT book_id, count(*) AS n_lines FROM book_lines GROUP BY book_id)
LEFT JOIN {_BOOK_COUNTS} USING (book_id)
GROUP BY book_id, n_lines
"""

BOOK_KEYWORDS = f"""
SELECT book_id,
       (row_number() OVER (PARTITION BY book_id ORDER BY round(score, 9) DESC, word))::INT AS place,
       word, count, score
FROM (SELECT *, count * ln(count(DISTINCT book_id) OVER () / count(*) OVER (PARTITION BY word))
                AS score
      FROM {_BOOK_COUNTS})
QUALIFY place <= 10
"""

BOOK_CLUSTERS = f"""
WITH RECURSIVE
shares AS MATERIALIZED ({WORD_COUNTS_BY_BOOK}),
books AS (SELECT DISTINCT book_id FROM shares),
common AS ({WORD_COUNT} ORDER BY count DESC, word LIMIT 100),
vectors AS MATERIALIZED (
    SELECT book_id, word, coalesce(share, 0) AS share
    FROM (SELECT book_id, unnest((SELECT list(word) FROM common)) AS word FROM books)
    LEFT JOIN shares USING (book_id, word)),
centers(iteration, cluster_id, word, mean) AS (
    SELECT 0, * FROM vectors WHERE book_id IN (SELECT book_id FROM books ORDER BY book_id LIMIT 8)
    UNION ALL
    SELECT iteration + 1, cluster_id, word, avg(share)
    FROM (SELECT iteration, book_id, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id
          FROM (SELECT iteration, book_id, cluster_id,
                       sqrt(sum(pow(share - mean, 2) ORDER BY word)) AS distance
                FROM vectors JOIN centers USING (word) WHERE iteration < 10 GROUP BY ALL)
          GROUP BY iteration, book_id)
    JOIN vectors USING (book_id)
    GROUP BY iteration, cluster_id, word)
SELECT book_id, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id,
       {snap_to_zero("min(distance)")} AS distance
FROM (SELECT book_id, cluster_id, sqrt(sum(pow(share - mean, 2) ORDER BY word)) AS distance
      FROM vectors JOIN centers USING (word) WHERE iteration = 10 GROUP BY ALL)
GROUP BY book_id
"""

WORD_INDEX = f"""
SELECT word, count(DISTINCT (book_id, line_no)) AS n_lines,
       list(DISTINCT book_id ORDER BY book_id) AS book_ids,
       first(line_no ORDER BY book_id, line_no) AS first_line_no
FROM {_BOOK_WORDS}
GROUP BY word
"""

WORD_PAIR_COUNTS = f"""
SELECT word, next_word, count(*) AS count
FROM (SELECT word, lead(word) OVER (PARTITION BY book_id ORDER BY line_no, word_no) AS next_word
      FROM (SELECT DISTINCT * FROM ({TOKENIZE})))
WHERE next_word IS NOT NULL
GROUP BY word, next_word
"""

WORD_COLLOCATIONS = f"""
SELECT *, ln(count * sum(count) OVER () / sum(count) OVER (PARTITION BY word)
                                        / sum(count) OVER (PARTITION BY next_word)) AS pmi
FROM ({WORD_PAIR_COUNTS})
QUALIFY count >= 5
"""

WORD_COUNT_MERGE = f"""
SELECT word, count(*) AS count,
       min({to_utc("landed_at")})::DATE AS first_day, max({to_utc("landed_at")})::DATE AS last_day
FROM {_BOOK_WORDS}
GROUP BY word
"""
