"""DuckDB SQL reference implementations of the queries in ``clustering``."""

from lexmast.plans.inputs_sql import (
    IS_CLEAN,
    IS_COMPLETE,
    GREAT_CIRCLE_DISTANCE,
    LATEST_CENTERS,
    LTE,
    IS_NOT_LTE,
    HAS_VALID_POSITION,
    PLANAR_DISTANCE,
    kmeans_cte,
    snap_to_zero,
)


def _points_sql(where: str, group: str = "0", weight: str = "1") -> str:
    return f"""
    SELECT {group} AS grp, seq, radio, mcc, net, lat, lon, {weight} AS weight
    FROM towers WHERE {where} AND {IS_NOT_LTE}"""


def _seeds_sql(where: str, k: int | str = 500, group: str = "0") -> str:
    return f"""
    SELECT * FROM (SELECT {group} AS grp, seq, cell AS cluster_id, lat, lon
                   FROM towers WHERE {where} AND {LTE})
    QUALIFY row_number() OVER (PARTITION BY grp ORDER BY seq) <= {k}"""


_STUDY = f"{IS_CLEAN} AND net IN (1, 3, 6)"
_IN_AREA = f"{IS_CLEAN} AND mcc IS NOT NULL AND area IS NOT NULL"
_AREA = "[mcc, net, area]"
_EACH_K = "unnest([100, 500, 1000])"
_EACH_NET = "unnest((SELECT list(DISTINCT net) FROM towers))"

_X = "sum(cos(radians(lat)) * cos(radians(lon)) ORDER BY seq)"
_Y = "sum(cos(radians(lat)) * sin(radians(lon)) ORDER BY seq)"
_Z = "sum(sin(radians(lat)) ORDER BY seq)"
_MEAN_DIRECTION = f"""
    lat: degrees(atan2({_Z}, sqrt({_X} * {_X} + {_Y} * {_Y}))), lon: degrees(atan2({_Y}, {_X}))"""

NEAREST_CENTER = f"""
{kmeans_cte(_points_sql(IS_COMPLETE), _seeds_sql(IS_COMPLETE), 0)}
SELECT seq, cluster_id, distance FROM labels
"""

KMEANS_CENTERS = f"""
{kmeans_cte(_points_sql(f"{IS_COMPLETE} AND net IN (1, 6, 78)"), _seeds_sql(IS_COMPLETE), 10)}
SELECT cluster_id, lat, lon, n_points FROM centers
"""

KMEANS_WEIGHTED = f"""
{kmeans_cte(_points_sql(_STUDY, weight="greatest(coalesce(samples, 1), 1)"), _seeds_sql(IS_CLEAN), 10)}
SELECT cluster_id, lat, lon, n_points, weight FROM centers
"""

KMEANS_GREAT_CIRCLE = f"""
{kmeans_cte(_points_sql(_STUDY), _seeds_sql(IS_CLEAN), 10, GREAT_CIRCLE_DISTANCE, _MEAN_DIRECTION)}
SELECT seq, cluster_id, {snap_to_zero("distance", "1e-6")} AS distance_km FROM labels
"""

KMEANS_PER_NETWORK = f"""
{kmeans_cte(_points_sql(IS_CLEAN, "net"), _seeds_sql(IS_CLEAN, group=_EACH_NET), 10)}
SELECT seq, net, cluster_id FROM labels
"""

KMEANS_PER_AREA = f"""
{kmeans_cte(_points_sql(_IN_AREA, _AREA), _seeds_sql(_IN_AREA, 8, _AREA), 10)}
SELECT grp[1]::INT AS mcc, grp[2]::INT AS net, grp[3] AS area, cluster_id, lat, lon, n_points
FROM centers
"""

KMEANS_K_SWEEP = f"""
{kmeans_cte(_points_sql(_STUDY, _EACH_K), _seeds_sql(IS_CLEAN, "grp", _EACH_K), 100)}
SELECT grp AS k, count(*) AS n_clusters, max(size) AS largest, sum(sse) AS sse
FROM (SELECT grp, cluster_id, count(*) AS size, sum(distance * distance) AS sse
      FROM labels GROUP BY ALL)
GROUP BY grp
"""

KMEANS_ROUND_TRACE = f"""
{kmeans_cte(_points_sql(_STUDY), _seeds_sql(IS_CLEAN), 100)},
steps AS (
    SELECT c.iteration, count(DISTINCT c.cluster_id) AS n_centers,
           count(*) FILTER (p.cluster_id IS DISTINCT FROM p.before) AS n_moved,
           sum(pow({PLANAR_DISTANCE}, 2)) AS sse
    FROM (SELECT *, lag(cluster_id) OVER (PARTITION BY seq ORDER BY iteration) AS before
          FROM joined) p
    JOIN (SELECT iteration, unnest(centers, recursive := true) FROM history) c
      ON c.iteration = p.iteration + 1 AND c.cluster_id = p.cluster_id
    GROUP BY c.iteration)
SELECT n::INT AS round_no, n_centers, if(n = iteration, n_moved, 0) AS n_moved, sse
FROM range(1, 101) numbers(n) ASOF JOIN steps ON n >= iteration
"""

KMEANS_RESUME = f"""
{kmeans_cte(_points_sql(_STUDY), _seeds_sql(IS_CLEAN), 500)}
SELECT cluster_id, lat, lon, n_points FROM centers
"""

_WARM_SEEDS = f"SELECT 0 AS grp, cluster_id AS seq, * FROM {LATEST_CENTERS}"

KMEANS_WARM_START = f"""
{kmeans_cte(_points_sql(f"{HAS_VALID_POSITION} AND net IN (1, 6, 78)"), _WARM_SEEDS, 10)}
SELECT cluster_id, c.lat, c.lon, coalesce(n_points, 0) AS n_points, {snap_to_zero(PLANAR_DISTANCE)} AS shift
FROM seeds p LEFT JOIN centers c USING (cluster_id)
"""

CLUSTER_RADIO_MIX = f"""
{kmeans_cte(_points_sql(IS_CLEAN), _seeds_sql(IS_CLEAN), 10)}
SELECT cluster_id, radio, count(*) AS n_points, count(DISTINCT (mcc, net)) AS n_networks,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share
FROM labels
GROUP BY cluster_id, radio
"""

# Covers only the cluster_map_job columns that don't depend on row order in the CSV files.
CLUSTER_EXTENTS = f"""
{kmeans_cte(_points_sql(_STUDY), _seeds_sql(IS_CLEAN), 10)}
SELECT cluster_id, count(*) AS n_points,
       min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM labels
GROUP BY cluster_id
"""

FARTHEST_FIRST_SEEDS = f"""
WITH RECURSIVE gaps(pick_no, seq, cell, lat, lon, gap) AS (
    SELECT 1, seq, cell, lat, lon, 'Infinity'::DOUBLE FROM towers WHERE {IS_CLEAN} AND {LTE}
    UNION ALL
    SELECT pick_no + 1, seq, cell, lat, lon, least(gap, {PLANAR_DISTANCE})
    FROM (SELECT *, first({{lat: lat, lon: lon}}) OVER (ORDER BY gap DESC, seq) AS c FROM gaps) p
    WHERE pick_no < 100)
SELECT pick_no, seq, cell, lat, lon, CASE WHEN pick_no > 1 THEN gap END AS distance
FROM gaps WHERE gap > 0
QUALIFY row_number() OVER (PARTITION BY pick_no ORDER BY gap DESC, seq) = 1
"""
