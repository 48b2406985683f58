"""DuckDB SQL equivalents of the queries in ``runs``."""

from lexmast.plans.inputs_sql import (
    MEAN_POSITION,
    PLANAR_DISTANCE,
    STORED_POINTS,
    snap_to_zero,
)

_CENTERS = f"""(
    SELECT run_id, cluster_id, {MEAN_POSITION} FROM {STORED_POINTS} GROUP BY ALL)"""

_OWNERS = f"""(
    SELECT run_id, lat, lon, min(cluster_id) AS cluster_id FROM {STORED_POINTS} GROUP BY ALL)"""

_DISTANCE = snap_to_zero(PLANAR_DISTANCE)

CLUSTER_SUMS = """
SELECT run_id, cluster_id, count(*) AS n_points, sum(lat) AS sum_lat, sum(lon) AS sum_lon
FROM cluster_points
GROUP BY run_id, cluster_id
"""

CLUSTER_MEANS = f"""
SELECT *, sum_lat / n_points AS lat, sum_lon / n_points AS lon FROM ({CLUSTER_SUMS})
"""

CLUSTER_PROFILE = f"""
SELECT *
FROM (SELECT run_id, cluster_id, count(*) AS n_points,
             sqrt(avg(pow({_DISTANCE}, 2))) AS rms_radius, max({_DISTANCE}) AS max_radius
      FROM {STORED_POINTS} p JOIN {_CENTERS} c USING (run_id, cluster_id)
      GROUP BY run_id, cluster_id)
LEFT JOIN (
      SELECT p.run_id, p.cluster_id,
             arg_min(c.cluster_id, ({_DISTANCE}, c.cluster_id)) AS neighbor_id,
             min({_DISTANCE}) AS neighbor_distance
      FROM {_CENTERS} p JOIN {_CENTERS} c ON c.run_id = p.run_id AND c.cluster_id <> p.cluster_id
      GROUP BY p.run_id, p.cluster_id) USING (run_id, cluster_id)
"""

CLUSTER_OUTLIERS = f"""
SELECT point_id, run_id, cluster_id, {PLANAR_DISTANCE} AS distance,
       sqrt(avg(pow({PLANAR_DISTANCE}, 2)) OVER (PARTITION BY run_id, cluster_id)) AS rms_radius
FROM {STORED_POINTS} p JOIN {_CENTERS} c USING (run_id, cluster_id)
QUALIFY distance - 3 * rms_radius > 1e-9
"""

CLUSTER_RUN_QUALITY = f"""
SELECT run_id, count(*) AS n_points, count(DISTINCT cluster_id) AS n_clusters, sum(a * a) AS sse,
       count(*) FILTER (a - b > 1e-9) AS n_misplaced,
       avg(CASE WHEN a = 0 AND b = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM (SELECT run_id, point_id, p.cluster_id,
             min({_DISTANCE}) FILTER (c.cluster_id = p.cluster_id) AS a,
             min({_DISTANCE}) FILTER (c.cluster_id <> p.cluster_id) AS b
      FROM {STORED_POINTS} p JOIN {_CENTERS} c USING (run_id)
      GROUP BY run_id, point_id, p.cluster_id)
GROUP BY run_id
"""

CLUSTER_RUN_AGREEMENT = f"""
WITH partners AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b,
           count(*) OVER (PARTITION BY run_a, run_b, a.cluster_id) - 1 AS in_a,
           count(*) OVER (PARTITION BY run_a, run_b, b.cluster_id) - 1 AS in_b,
           count(*) OVER (PARTITION BY run_a, run_b, a.cluster_id, b.cluster_id) - 1 AS in_both
    FROM {_OWNERS} a JOIN {_OWNERS} b ON a.lat = b.lat AND a.lon = b.lon AND a.run_id < b.run_id)
SELECT run_a, run_b, n_shared,
       coalesce((s - e) / nullif((a + b) / 2 - e, 0), 1) AS adjusted_rand
FROM (SELECT run_a, run_b, count(*) AS n_shared,
             sum(in_a) / 2 AS a, sum(in_b) / 2 AS b, sum(in_both) / 2 AS s,
             a * b / nullif(n_shared * (n_shared - 1) / 2, 0) AS e
      FROM partners GROUP BY run_a, run_b)
"""

CLUSTER_RUN_MATCHING = f"""
WITH runs AS (
    SELECT run_id, lead(run_id) OVER (ORDER BY run_id) AS next_run
    FROM (SELECT DISTINCT run_id FROM {STORED_POINTS})
    QUALIFY next_run IS NOT NULL)
SELECT run_id, cluster_id, sum(n)::BIGINT AS n_positions, count(successor) AS n_successors,
       first(successor ORDER BY n DESC, successor) FILTER (successor IS NOT NULL) AS match_id,
       coalesce(max(n) FILTER (successor IS NOT NULL), 0) AS n_matched
FROM (SELECT a.run_id, a.cluster_id, b.cluster_id AS successor, count(*) AS n
      FROM {_OWNERS} a JOIN runs USING (run_id)
      LEFT JOIN {_OWNERS} b ON b.run_id = next_run AND b.lat = a.lat AND b.lon = a.lon
      GROUP BY ALL)
GROUP BY run_id, cluster_id
"""


def plot_series_sql(points_sql: str) -> str:
    """Return SQL that assigns points to plot series.

    ``points_sql`` must select ``run_id``, ``seq``, ``cluster_id``, ``lat`` and ``lon``.
    """
    return f"""
    SELECT run_id, cluster_id,
           row_number() OVER (PARTITION BY run_id, cluster_id ORDER BY seq) AS point_no,
           (dense_rank() OVER (PARTITION BY run_id ORDER BY first_seq) - 1)::INT AS series_idx,
           series_idx % 16 AS color_slot, lat, lon
    FROM (SELECT *, min(seq) OVER (PARTITION BY run_id, cluster_id) AS first_seq FROM ({points_sql}))"""


CLUSTER_SERIES = plot_series_sql("SELECT point_id AS seq, * FROM cluster_points")

CLUSTER_PLOT_RASTER = f"""
WITH scaled AS (
    SELECT run_id, cluster_id, min(point_id) OVER (PARTITION BY run_id, cluster_id) AS first_point,
           (lon - min(lon) OVER run) / nullif(max(lon) OVER run - min(lon) OVER run, 0) AS east,
           (lat - min(lat) OVER run) / nullif(max(lat) OVER run - min(lat) OVER run, 0) AS north
    FROM {STORED_POINTS}
    WINDOW run AS (PARTITION BY run_id))
SELECT run_id, least(floor(coalesce(east, 0) * 1024), 1023)::INT AS x,
       least(floor(coalesce(north, 0) * 1024), 1023)::INT AS y, count(*) AS n_points,
       arg_max(cluster_id, layer) AS cluster_id, (max(layer) % 16)::INT AS color_slot
FROM (SELECT *, dense_rank() OVER (PARTITION BY run_id ORDER BY first_point) - 1 AS layer
      FROM scaled)
GROUP BY run_id, x, y
"""

CLUSTER_PLOT_SAMPLE = f"""
SELECT point_id, run_id, cluster_id, lat, lon, n / least(n, 50) AS weight
FROM (SELECT *, count(*) OVER cluster AS n, row_number() OVER (cluster ORDER BY point_id) AS place
      FROM {STORED_POINTS}
      WINDOW cluster AS (PARTITION BY run_id, cluster_id))
WHERE n <= 50 OR list_contains(list_transform(range(50), lambda i: 1 + i * n // 50), place)
"""
