"""Nearest-neighbor joins from non-LTE towers to LTE towers. Both sides may be of any size."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    year,
)

from lexmast import settings
from lexmast.functions.dates import utc_date
from lexmast.functions.geo import (
    EARTH_RADIUS_KM,
    DISTANCE_EPSILON,
    SPHERE,
    chord_to_km,
    grid_cell,
    unit_vector,
)
from lexmast.operators.nearest import MATCHES, find_nearest_site, find_nearest_sites
from lexmast.operators.sizing import Rows, collect_if_small
from lexmast.operators.towers import is_lte, select_points
from lexmast.scratch import checkpoint


def nearest_lte(towers: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Return the ``lte_seq`` of, and ``distance`` to, the LTE tower nearest each non-LTE tower.

    With ``tolerance``, a match may be up to that many degrees farther than the true nearest. LTE
    towers are then downsampled to one per grid cell of that diagonal, capping density in cities.
    """
    sites = _select_lte_towers(towers, "lat", "lon")
    if tolerance:
        sites = sites.groupBy(*grid_cell(math.ceil(math.sqrt(2) / tolerance))).agg(
            F.min("lte_seq").alias("lte_seq"),
            min_by("lat", "lte_seq").alias("lat"),
            min_by("lon", "lte_seq").alias("lon"),
        )
    points = select_points(towers).select("seq", "lat", "lon")
    return find_nearest_site(points, sites, "lte_seq").select(
        "seq", "lte_seq", "distance"
    )


def nearest_lte_in_network(towers: DataFrame, k: int) -> DataFrame:
    """Return each non-LTE tower's ``k`` nearest LTE towers in its network, one row per match."""
    towers = with_network(towers)
    points = select_points(towers).select("seq", "network", "lat", "lon")
    sites = _select_lte_towers(towers, "network", "lat", "lon")
    return (
        find_nearest_sites(points, sites, k, "lte_seq", by="network")
        .select("seq", posexplode(MATCHES).alias("position", "match"))
        .select(
            "seq",
            (col("position") + 1).alias("place"),
            col("match.id").alias("lte_seq"),
            "match.distance",
        )
    )


def lte_load(towers: DataFrame) -> DataFrame:
    """For each LTE tower, aggregate the non-LTE towers in its network that have it as nearest."""
    towers = with_network(towers)
    points = select_points(towers).select("network", "lat", "lon", "samples")
    sites = _select_lte_towers(towers, "network", "lat", "lon")
    load = (
        find_nearest_site(points, sites, "lte_seq", by="network")
        .groupBy("lte_seq")
        .agg(
            count("*").alias("n_points"),
            F.sum("samples").alias("samples"),
            F.max("distance").alias("max_distance"),
        )
    )
    return (
        sites.select("lte_seq")
        .join(load, "lte_seq", "left")
        .fillna(0, ["n_points", "samples"])
    )


def coverage_gaps(towers: DataFrame, radius_km: float) -> DataFrame:
    """Return non-LTE towers with no same-network LTE tower within ``radius_km`` (great-circle)."""
    towers = with_network(towers).withColumns(unit_vector())
    columns = ["seq", "mcc", "net", "lat", "lon"]
    points = select_points(towers).select(*columns, "network", *SPHERE.axes)
    sites = _select_lte_towers(towers, "network", *SPHERE.axes)
    matched = find_nearest_site(points, sites, "lte_seq", by="network", space=SPHERE)
    is_uncovered = isnull("distance") | (chord_to_km(col("distance")) > radius_km)
    return matched.filter(is_uncovered).select(*columns)


def rollout_timeline(towers: DataFrame, radius_km: float) -> DataFrame:
    """Return cumulative counts of LTE, non-LTE and LTE-covered towers per network and UTC year.

    A single join finds the oldest LTE tower in range of each non-LTE tower, covering all years.
    """
    towers = with_network(towers).dropna(subset="created").withColumns(unit_vector())
    towers = towers.withColumn("year", year(utc_date("created")))
    sites = _select_lte_towers(
        towers, "network", col("year").alias("lte_year"), *SPHERE.axes
    )
    sites = collect_if_small(sites.drop("lte_seq"))
    max_chord = _max_chord_within_reach(towers.sparkSession, radius_km)
    towers = _with_nearby_lte_flag(towers, sites, max_chord)
    points = select_points(towers).filter(~col("lte_next_door"))
    points = points.select("mcc", "net", "network", "year", *SPHERE.axes)
    matched = find_nearest_site(
        points, sites, "lte_year", by="network", space=SPHERE, first_within=max_chord
    )
    covered = matched.dropna(subset="lte_year").select(
        "mcc", "net", greatest("year", col("lte_year").cast("int")).alias("year")
    )

    yearly_counts = checkpoint(
        towers.groupBy("mcc", "net", "year").agg(
            count_if(is_lte()).alias("n_lte"),
            count_if(~is_lte()).alias("n_points"),
            count_if(~is_lte() & col("lte_next_door")).alias("n_covered"),
        )
    )
    max_year = yearly_counts.agg(F.max("year")).first()[0] or 0
    all_years = explode(sequence(F.min("year"), lit(max_year))).alias("year")
    count_cols = ["n_lte", "n_points", "n_covered"]
    events = (
        yearly_counts.unionByName(
            covered.withColumn("n_covered", lit(1)), allowMissingColumns=True
        )
        .unionByName(
            yearly_counts.groupBy("mcc", "net").agg(all_years), allowMissingColumns=True
        )
        .fillna(0, count_cols)
    )
    cumulative_window = Window.partitionBy("mcc", "net").orderBy("year")
    return events.groupBy("mcc", "net", "year").agg(
        *[F.sum(F.sum(name)).over(cumulative_window).alias(name) for name in count_cols]
    )


def with_network(towers: DataFrame) -> DataFrame:
    """Pack the 32-bit ``mcc`` and ``net`` into a ``network`` key, dropping rows missing either."""
    network = shiftleft(col("mcc").cast("long"), 32) + pmod("net", lit(2**32))
    return towers.filter(isnotnull("mcc") & isnotnull("net")).withColumn(
        "network", network
    )


def _select_lte_towers(towers: DataFrame, *columns: Column | str) -> DataFrame:
    return towers.filter(is_lte()).select(col("seq").alias("lte_seq"), *columns)


def _with_nearby_lte_flag(
    towers: DataFrame, sites: Rows, max_chord: float
) -> DataFrame:
    """Add ``lte_next_door``: if true, the tower was covered from its first year and needs no search.

    Space is divided into cubes with a diagonal under ``max_chord``, and each tower is compared with
    the oldest LTE tower in its cube. Only cubes with over 1 / limit of the sites are used, so they
    fit the broadcast limit. If the sites themselves fit, there is no shuffle to avoid.
    """
    if isinstance(sites, pa.Table) or max_chord < DISTANCE_EPSILON:
        return towers.withColumn("lte_next_door", lit(False))
    cube_size = 0.99 * max_chord / math.sqrt(3)
    cube_cols = {f"cube_{axis}": floor(col(axis) / cube_size) for axis in SPHERE.axes}
    dense_cubes = checkpoint(
        sites.withColumns(cube_cols)
        .groupBy("network", *cube_cols)
        .agg(F.min("lte_year").alias("lte_since"), count("*").alias("n_sites"))
        .filter(
            col("n_sites") * settings.max_broadcast_rows(towers.sparkSession)
            > sites.count()
        )
        .drop("n_sites")
    )
    joined = towers.withColumns(cube_cols).join(
        broadcast(dense_cubes), ["network", *cube_cols], "left"
    )
    is_covered = coalesce(col("lte_since") <= col("year"), lit(False))
    return joined.select(*towers.columns, is_covered.alias("lte_next_door"))


def _max_chord_within_reach(spark: SparkSession, radius_km: float) -> float:
    """Return the longest chord that ``chord_to_km`` maps within ``radius_km``, or -1 if none.

    The inverse formula can be off by a few ULPs, so neighboring floats are tested too. A chord of
    3 is a sentinel that covers the whole globe.
    """
    estimate = 2 * math.sin(min(math.pi / 2, abs(radius_km) / (2 * EARTH_RADIUS_KM)))
    chords = pa.table(
        {
            "chord": [
                3.0,
                *(estimate + step * math.ulp(estimate) for step in range(-8, 9)),
            ]
        }
    )
    within_radius = spark.createDataFrame(chords).filter(
        chord_to_km(col("chord")) <= radius_km
    )
    return max((row.chord for row in within_radius.collect()), default=-1.0)
