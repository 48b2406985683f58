"""DuckDB SQL equivalents of the queries in ``towers``."""

from lexmast.plans.inputs_sql import (
    IS_CLEAN,
    IS_COMPLETE,
    GREAT_CIRCLE_DISTANCE,
    LTE,
    IS_NOT_LTE,
    HAS_VALID_POSITION,
    PLANAR_DISTANCE,
    to_utc,
)


def int_field(index: int) -> str:
    """Return SQL that parses field ``index`` (1-based) of ``line`` as an INT, or null."""
    field = f"trim(string_split(line, ',')[{index}], ' ')"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS INT) END"


def double_field(index: int) -> str:
    """Return SQL that parses field ``index`` (1-based) of ``line`` as a DOUBLE, or null."""
    field = f"trim(string_split(line, ',')[{index}], ' ')"
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS DOUBLE) END"


PARSED_LINES = f"""(
    SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS seq,
           string_split(line, ',')[1] AS radio, {int_field(3)} AS net, {int_field(5)} AS cell,
           {double_field(7)} AS lon, {double_field(8)} AS lat,
           CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_id) THEN 'header'
                WHEN trim(line, ' ') = '' THEN 'blank'
                WHEN len(string_split(line, ',')) < 8 THEN 'short'
                WHEN net IS NULL THEN 'bad_net' WHEN cell IS NULL THEN 'bad_cell'
                WHEN lon IS NULL THEN 'bad_lon' WHEN lat IS NULL THEN 'bad_lat'
                ELSE 'ok' END AS outcome
    FROM tower_lines)"""

_OTHERS = f"(SELECT * FROM towers WHERE {HAS_VALID_POSITION} AND {IS_NOT_LTE})"
_LTE_TOWERS = f"(SELECT * FROM towers WHERE {HAS_VALID_POSITION} AND {LTE})"

NETWORK_FILTER = f"""
SELECT seq, radio, net, cell, lon, lat FROM towers WHERE {IS_COMPLETE} AND net IN (1, 6, 78)
"""

TOWER_POINTS = f"SELECT seq, lat, lon FROM ({NETWORK_FILTER}) WHERE {IS_NOT_LTE}"

TOWER_SEEDS = f"SELECT seq, cell AS cluster_id, lat, lon FROM towers WHERE {IS_COMPLETE} AND {LTE}"

FIRST_K_SEEDS = f"{TOWER_SEEDS} ORDER BY seq LIMIT 500"

TOWER_SPLIT = f"""
SELECT seq, 'seed' AS role, cluster_id, lat, lon FROM ({FIRST_K_SEEDS})
UNION ALL
SELECT seq, 'point', NULL, lat, lon FROM ({TOWER_POINTS})
"""

TOWER_NETWORK_SUMMARY = f"""
SELECT CASE grouping(mcc, net) WHEN 0 THEN 'network' WHEN 1 THEN 'country' ELSE 'all' END AS scope,
       mcc, net, count(*) AS n_rows,
       count(*) FILTER ({IS_COMPLETE} AND {LTE}) AS n_lte,
       count(*) FILTER ({IS_COMPLETE} AND {IS_NOT_LTE}) AS n_points,
       count(DISTINCT cell) FILTER ({IS_COMPLETE} AND {LTE}) AS n_lte_cells
FROM towers
GROUP BY ROLLUP (mcc, net)
"""

SEED_ID_COLLISIONS = f"""
SELECT cell, count(*) AS n_towers, count(DISTINCT (mcc, net)) AS n_networks, min(seq) AS first_seq,
       sqrt(pow(max(lat) - min(lat), 2) + pow(max(lon) - min(lon), 2)) AS span
FROM towers WHERE {IS_CLEAN} AND {LTE}
GROUP BY cell HAVING count(*) > 1
"""

TOWER_POSITION_FAULTS = f"""
WITH piled AS (
    SELECT *, count(DISTINCT (mcc, net, area)) FILTER (mcc + net + area IS NOT NULL)
                  OVER (PARTITION BY lat, lon) AS n_areas
    FROM towers),
homes AS (
    SELECT mcc, net, area, {{lon: floor(lon) + 0.5, lat: floor(lat) + 0.5}} AS c
    FROM (SELECT DISTINCT mcc, net, area, lat, lon FROM piled WHERE {HAS_VALID_POSITION} AND n_areas < 10)
    GROUP BY mcc, net, area, c
    QUALIFY count(*) OVER (PARTITION BY mcc, net, area ORDER BY count(*) DESC) = 1),
judged AS (
    SELECT *,
           [CASE WHEN abs(p.lat) <= 90 AND abs(p.lon) <= 180 THEN {GREAT_CIRCLE_DISTANCE} <= 300 END
            FOR p IN [{{lat: lat, lon: lon}}, {{lat: lon, lon: lat}}]] AS near_home
    FROM piled LEFT JOIN homes USING (mcc, net, area))
SELECT seq, mcc, net, area, lat, lon,
       CASE WHEN coalesce(isnan(abs(lat) + abs(lon)), true) THEN 'missing'
            WHEN n_areas >= 10 THEN 'placeholder'
            WHEN near_home[1] THEN NULL
            WHEN near_home[2] THEN 'swapped'
            WHEN NOT ({HAS_VALID_POSITION}) THEN 'impossible'
            WHEN c IS NOT NULL THEN 'stray' END AS fault
FROM judged WHERE fault IS NOT NULL
"""

TOWER_POSITION_JUMPS = f"""
SELECT radio, mcc, net, area, cell, update_id, c.update_id AS previous_update_id,
       {GREAT_CIRCLE_DISTANCE} AS distance_km
FROM (SELECT *, lag({{update_id: update_id, lat: lat, lon: lon}})
                    OVER (PARTITION BY radio, mcc, net, area, cell ORDER BY updated, update_id) AS c
      FROM (SELECT DISTINCT * FROM tower_updates)
      WHERE {HAS_VALID_POSITION} AND COLUMNS('^(radio|mcc|net|area|cell|updated)$') IS NOT NULL) p
WHERE c IS NOT NULL AND distance_km > 35
"""

TOWER_DENSITY_GRID = f"""
SELECT zoom, floor(lon * pow(2, zoom))::INT AS grid_x, floor(lat * pow(2, zoom))::INT AS grid_y,
       count(*) FILTER ({LTE}) AS n_lte, count(*) FILTER ({IS_NOT_LTE}) AS n_other
FROM (SELECT *, unnest([0, 2, 4, 6]) AS zoom FROM towers WHERE {HAS_VALID_POSITION})
GROUP BY ALL
"""

TOWER_DENSE_REGIONS = f"""
WITH RECURSIVE
dense AS (
    SELECT floor(lon * 32)::INT AS grid_x, floor(lat * 32)::INT AS grid_y, count(*) AS n_towers
    FROM towers WHERE {HAS_VALID_POSITION} GROUP BY ALL HAVING count(*) >= 5),
reached(grid_x, grid_y, x, y) AS (
    SELECT grid_x, grid_y, grid_x, grid_y FROM dense
    UNION
    SELECT r.grid_x, r.grid_y, d.grid_x, d.grid_y
    FROM reached r
    JOIN dense d ON d.grid_x BETWEEN r.x - 1 AND r.x + 1 AND d.grid_y BETWEEN r.y - 1 AND r.y + 1)
SELECT grid_x, grid_y, n_towers, region[1] AS region_x, region[2] AS region_y,
       (sum(n_towers) OVER (PARTITION BY region))::BIGINT AS region_towers
FROM dense
JOIN (SELECT grid_x, grid_y, min([x, y]) AS region FROM reached GROUP BY ALL) USING (grid_x, grid_y)
"""

TOWER_CSV_REJECT_REPORT = f"""
SELECT file_id, outcome, count(*) AS n_lines, min(line_no) AS first_line_no
FROM {PARSED_LINES}
GROUP BY file_id, outcome
"""

TOWER_UPSERT = f"""
SELECT radio, mcc, net, area, cell, lon, lat, samples, {to_utc("r.updated")} AS updated,
       CASE WHEN bool_and(is_update) OVER tower THEN 'inserted'
            WHEN is_update THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT *, seq AS id, false AS is_update FROM towers
      UNION ALL BY NAME
      SELECT *, update_id AS id, true AS is_update FROM tower_updates) r
WHERE radio IS NOT NULL AND mcc IS NOT NULL AND net IS NOT NULL
  AND area IS NOT NULL AND cell IS NOT NULL
WINDOW tower AS (PARTITION BY radio, mcc, net, area, cell)
QUALIFY row_number() OVER (tower ORDER BY r.updated DESC NULLS LAST, is_update DESC, id DESC) = 1
"""

NEAREST_LTE_TOWER = f"""
WITH least AS (
    SELECT p.seq, p.lat, p.lon, min({PLANAR_DISTANCE}) AS distance
    FROM {_OTHERS} p LEFT JOIN {_LTE_TOWERS} c ON true GROUP BY ALL)
SELECT p.seq, min(c.seq) AS lte_seq, p.distance
FROM least p LEFT JOIN {_LTE_TOWERS} c ON {PLANAR_DISTANCE} = p.distance
GROUP BY p.seq, p.distance
"""

NEAREST_THREE_LTE = f"""
SELECT p.seq, (row_number() OVER (PARTITION BY p.seq ORDER BY {PLANAR_DISTANCE}, c.seq))::INT AS place,
       c.seq AS lte_seq, {PLANAR_DISTANCE} AS distance
FROM {_OTHERS} p JOIN {_LTE_TOWERS} c USING (mcc, net)
QUALIFY place <= 3
"""

LTE_TOWER_LOAD = f"""
SELECT c.seq AS lte_seq, count(n.seq) AS n_points, coalesce(sum(p.samples), 0)::BIGINT AS samples,
       max(n.distance) AS max_distance
FROM {_LTE_TOWERS} c
LEFT JOIN (SELECT * FROM ({NEAREST_THREE_LTE}) WHERE place = 1) n ON n.lte_seq = c.seq
LEFT JOIN towers p ON p.seq = n.seq
WHERE c.mcc IS NOT NULL AND c.net IS NOT NULL
GROUP BY c.seq
"""

LTE_COVERAGE_GAPS = f"""
SELECT seq, mcc, net, lat, lon
FROM {_OTHERS} p
ANTI JOIN {_LTE_TOWERS} c ON c.mcc = p.mcc AND c.net = p.net AND {GREAT_CIRCLE_DISTANCE} <= 10
WHERE mcc IS NOT NULL AND net IS NOT NULL
"""

LTE_ROLLOUT_TIMELINE = f"""
WITH used AS (
    SELECT *, year({to_utc("created")}) AS since FROM towers
    WHERE {HAS_VALID_POSITION} AND mcc IS NOT NULL AND net IS NOT NULL AND created IS NOT NULL),
reached AS (
    SELECT p.seq, min(c.since) AS reached_since
    FROM used p JOIN used c ON c.mcc = p.mcc AND c.net = p.net AND c.{LTE} AND {GREAT_CIRCLE_DISTANCE} <= 10
    GROUP BY p.seq)
SELECT mcc, net, year::INT AS year, count(*) FILTER ({LTE}) AS n_lte,
       count(*) FILTER ({IS_NOT_LTE}) AS n_points,
       count(*) FILTER ({IS_NOT_LTE} AND reached_since <= year) AS n_covered
FROM (SELECT *, unnest(range(since, (SELECT max(since) FROM used) + 1)) AS year
      FROM used LEFT JOIN reached USING (seq))
GROUP BY ALL
"""

TOWER_HISTORY_JOB = f"""
SELECT radio, mcc, net, area, cell, {to_utc("updated")} AS valid_from,
       lead(valid_from) OVER (PARTITION BY radio, mcc, net, area, cell
                              ORDER BY updated) AS valid_to,
       lon, lat, samples
FROM (SELECT *
      FROM (SELECT *, seq AS id, false AS is_update FROM towers
            UNION ALL BY NAME
            SELECT *, update_id AS id, true AS is_update FROM tower_updates)
      WHERE COLUMNS('^(radio|mcc|net|area|cell|updated)$') IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY radio, mcc, net, area, cell, updated
                                 ORDER BY is_update DESC, id DESC) = 1)
"""
