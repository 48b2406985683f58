"""SQL fragments shared by the ``*_sql`` modules.

Those modules provide a brute-force DuckDB reference implementation of each query, over views named
after the tables. The library never runs them; the tests use them to compute expected results.
"""

# Parquet statistics exclude NaN, and DuckDB drops a range filter that they imply is always true.
HAS_VALID_POSITION = (
    "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND isfinite(lat + lon)"
)
IS_COMPLETE = (
    "net IS NOT NULL AND cell IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL"
)
IS_CLEAN = f"{IS_COMPLETE} AND {HAS_VALID_POSITION}"
LTE = "radio = 'LTE'"
IS_NOT_LTE = "radio IS DISTINCT FROM 'LTE'"

STORED_POINTS = f"(SELECT * FROM cluster_points WHERE {HAS_VALID_POSITION})"

# Skip avg() for constant values: its rounding error would break ties between co-located clusters.
MEAN_POSITION = """
    if(min(lat) = max(lat), min(lat), avg(lat)) AS lat,
    if(min(lon) = max(lon), min(lon), avg(lon)) AS lon"""

LATEST_CENTERS = f"""(
    SELECT cluster_id, {MEAN_POSITION}
    FROM (SELECT * FROM {STORED_POINTS} QUALIFY run_id = max(run_id) OVER ())
    GROUP BY cluster_id)"""

# Distances between a point p and a center c.
PLANAR_DISTANCE = (
    "sqrt((p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon))"
)
GREAT_CIRCLE_DISTANCE = """(2 * 6371 * asin(least(1, sqrt(pow(sin(radians(p.lat - c.lat) / 2), 2)
    + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(p.lon - c.lon) / 2), 2)))))"""

_PLANAR_MEAN = """
    lat: sum(weight * lat ORDER BY seq) / sum(weight),
    lon: sum(weight * lon ORDER BY seq) / sum(weight)"""


def words(text_expr: str) -> str:
    """Return SQL that tokenizes text into a list of words.

    DuckDB lowercases U+0130 without the combining dot that Unicode specifies. That dot ends the
    word, so the character is replaced explicitly.
    """
    return f"regexp_extract_all(lower(replace({text_expr}, 'İ', 'i ')), '[a-z]+')"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC wall-clock time."""
    return f"make_timestamp(epoch_us({timestamp}))"


def snap_to_zero(distance: str, tolerance: str = "1e-9") -> str:
    """Return SQL that replaces a distance below ``tolerance`` with 0."""
    return f"(CASE WHEN {distance} < {tolerance} THEN 0 ELSE {distance} END)"


def kmeans_cte(
    points: str,
    seeds: str,
    iterations: int,
    distance: str = PLANAR_DISTANCE,
    mean: str = _PLANAR_MEAN,
) -> str:
    """Build a WITH clause that runs k-means per ``grp`` into final ``centers`` and ``labels``.

    ``points`` must select grp, seq, lat, lon and weight; ``seeds`` must select grp, seq,
    cluster_id, lat and lon. The clause also defines ``history``, each group's centers after every
    iteration until convergence, and ``joined``, each point's nearest center in every iteration.
    """

    def nearest_center_sql(centers_query):
        return f"""
        SELECT * EXCLUDE (centers, distances),
               CASE WHEN isfinite(list_min(distances)) THEN list_min(distances) END AS distance,
               CASE WHEN distance IS NULL THEN -1
                    ELSE centers[list_position(distances, distance)].cluster_id END AS cluster_id
        FROM (SELECT p.*, iteration, centers, digest,
                     list_transform(centers, lambda c: {distance}) AS distances
              FROM points p JOIN ({centers_query}) USING (grp))"""

    return f"""
WITH RECURSIVE
points AS MATERIALIZED ({points}),
seeds AS MATERIALIZED ({seeds}),
history(iteration, grp, centers, digest, changed) AS (
    SELECT 0, grp, centers, 0::UBIGINT, true
    FROM (SELECT DISTINCT grp FROM points) LEFT JOIN (
        SELECT grp, list({{cluster_id: cluster_id::BIGINT, lat: lat, lon: lon,
                           n_points: 0::BIGINT, weight: 0::BIGINT}} ORDER BY seq) AS centers
        FROM seeds GROUP BY grp) USING (grp)
    UNION ALL
    SELECT iteration + 1, grp, list(center ORDER BY cluster_id) AS moved,
           hash(moved), hash(moved) <> digest
    FROM (SELECT iteration, grp, digest, cluster_id,
                 {{cluster_id: cluster_id, {mean},
                   n_points: count(*), weight: sum(weight)::BIGINT}} AS center
          FROM ({nearest_center_sql(f"SELECT * FROM history WHERE changed AND iteration < {iterations}")})
          GROUP BY iteration, grp, digest, cluster_id)
    GROUP BY iteration, grp, digest),
final AS (SELECT * FROM history QUALIFY iteration = max(iteration) OVER (PARTITION BY grp)),
centers AS (SELECT grp, unnest(centers, recursive := true) FROM final),
joined AS ({nearest_center_sql("SELECT * FROM history")}),
labels AS ({nearest_center_sql("SELECT * FROM final")})
"""
