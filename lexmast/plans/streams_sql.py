"""DuckDB SQL that reproduces the final results of the queries in ``streams``."""

from lexmast.plans.inputs_sql import (
    LATEST_CENTERS,
    LTE,
    IS_NOT_LTE,
    HAS_VALID_POSITION,
    PLANAR_DISTANCE,
    to_utc,
    snap_to_zero,
    words,
)
from lexmast.plans.words_sql import WORD_COUNT

_CENTERS = f"(SELECT seq, lat, lon FROM towers WHERE {LTE} AND {HAS_VALID_POSITION} ORDER BY seq LIMIT 500)"
_REPORTS = "(SELECT DISTINCT * FROM tower_updates)"
_NEAREST = f"(SELECT arg_min(c.seq, ({PLANAR_DISTANCE}, c.seq)) FROM {_CENTERS} c)"

STREAM_WORD_COUNT = WORD_COUNT

STREAM_DAILY_TOP_WORDS = f"""
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, word))::INT AS place,
       word, count(*) AS count
FROM (SELECT {to_utc("scanned_at")}::DATE AS day, unnest({words("line")}) AS word
      FROM (SELECT DISTINCT * FROM book_lines) WHERE scanned_at IS NOT NULL)
GROUP BY day, word
QUALIFY place <= 10
"""

STREAM_NEAREST_CENTER = f"""
SELECT update_id, coalesce(arg_min(c.cluster_id, ({PLANAR_DISTANCE}, c.cluster_id)), -1) AS cluster_id,
       {snap_to_zero(f"min({PLANAR_DISTANCE})")} AS distance
FROM (SELECT *, {HAS_VALID_POSITION} AS located FROM {_REPORTS} WHERE {IS_NOT_LTE}) p
LEFT JOIN {LATEST_CENTERS} c ON located
GROUP BY update_id
"""

STREAM_CLUSTER_ACTIVITY = f"""
WITH matched AS (
    SELECT radio, time_bucket(INTERVAL 6 HOUR, {to_utc("updated")}) AS slot, {_NEAREST} AS center_seq
    FROM {_REPORTS} p
    WHERE {HAS_VALID_POSITION} AND {to_utc("updated")} >= {to_utc("landed_at")} - INTERVAL 48 HOUR)
SELECT slot - to_hours(back) AS window_start, center_seq,
       count(*) AS n_reports, count(*) FILTER ({LTE}) AS n_lte
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM matched WHERE center_seq IS NOT NULL)
GROUP BY ALL
"""

STREAM_CLUSTER_MEMBERSHIP = f"""
WITH newest AS (
    SELECT * FROM tower_updates
    WHERE {HAS_VALID_POSITION} AND radio <> 'LTE'
      AND mcc IS NOT NULL AND net IS NOT NULL AND area IS NOT NULL AND cell IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY radio, mcc, net, area, cell
                               ORDER BY updated DESC NULLS LAST, update_id DESC) = 1)
SELECT center_seq, count(*) AS n_towers, avg(lat) AS lat, avg(lon) AS lon
FROM (SELECT *, {_NEAREST} AS center_seq FROM newest p)
WHERE center_seq IS NOT NULL
GROUP BY center_seq
"""

STREAM_KMEANS_DAILY = f"""
WITH RECURSIVE
points AS MATERIALIZED (
    SELECT update_id, lat, lon, dense_rank() OVER (ORDER BY {to_utc("landed_at")}::DATE) AS day
    FROM {_REPORTS} WHERE {HAS_VALID_POSITION} AND {IS_NOT_LTE}),
centers(day, seq, lat, lon, weight) AS (
    SELECT 0::BIGINT, seq, lat, lon, 1::BIGINT FROM {_CENTERS}
    UNION ALL
    SELECT day, seq, sum(weight * lat) / sum(weight), sum(weight * lon) / sum(weight),
           sum(weight)::BIGINT
    FROM (SELECT day + 1 AS day, seq, lat, lon, weight FROM centers
          UNION ALL
          SELECT p.day, arg_min(c.seq, ({PLANAR_DISTANCE}, c.seq)), p.lat, p.lon, 1
          FROM points p JOIN centers c ON p.day = c.day + 1
          GROUP BY p.update_id, p.day, p.lat, p.lon)
    WHERE day <= (SELECT max(day) FROM points)
    GROUP BY day, seq)
SELECT seq AS center_seq, lat, lon, weight FROM centers QUALIFY day = max(day) OVER ()
"""
