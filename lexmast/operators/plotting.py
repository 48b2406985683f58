"""Prepare labelled points for plotting as series, rasters or samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log2,
    max_by,
    when,
)

from lexmast.functions.geo import bounding_box_aggs
from lexmast.operators.joins import lookup_join
from lexmast.operators.ranking import add_row_number, add_group_row_number
from lexmast.operators.runs import CLUSTER_KEYS

N_COLORS = 16

# Sampling buckets each cluster's point ids into ranges: target range size and range count cap.
_POINTS_PER_RANGE = 32
_MAX_RANGES = 4_096


def assign_plot_series(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number the points in each cluster by ``seq``, and the clusters by their first point.

    Each combination of the ``by`` columns, which must be non-null, is a separate plot.
    """
    group_keys = [*by, "cluster_id"]
    numbered = add_row_number(
        points.select(*group_keys, "seq", "lat", "lon"), [*group_keys, "seq"], "_row"
    )
    clusters = numbered.groupBy(*group_keys).agg(
        F.min("seq").alias("seq"), F.min("_row").alias("_first_row")
    )
    return lookup_join(numbered, _add_series_index(clusters, by), group_keys).select(
        *group_keys,
        (col("_row") - col("_first_row") + 1).alias("point_no"),
        "series_idx",
        "color_slot",
        "lat",
        "lon",
    )


def compute_series_extents(points: DataFrame) -> DataFrame:
    """Return the point count and bounding box of each series from ``assign_plot_series``."""
    return _add_series_index(
        points.groupBy("cluster_id").agg(
            count("*").alias("n_points"),
            *bounding_box_aggs(),
            F.min("seq").alias("seq"),
        )
    )


def rasterize(points: DataFrame, resolution: int) -> DataFrame:
    """Rasterize each run to ``resolution`` pixels per side, drawing later clusters on top."""
    clusters = points.groupBy(*CLUSTER_KEYS).agg(
        F.min("point_id").alias("first_point"), *bounding_box_aggs()
    )
    clusters = add_group_row_number(clusters, ["run_id"], ["first_point"], "layer")
    run_bounds = clusters.groupBy("run_id").agg(
        *[F.min(name).alias(name) for name in ("min_lat", "min_lon")],
        *[F.max(name).alias(name) for name in ("max_lat", "max_lon")],
    )
    layers = lookup_join(
        clusters.select(*CLUSTER_KEYS, "layer"), run_bounds, ["run_id"]
    )
    return (
        lookup_join(points, layers, CLUSTER_KEYS)
        .groupBy(
            "run_id",
            _pixel_index("lon", resolution).alias("x"),
            _pixel_index("lat", resolution).alias("y"),
        )
        .agg(
            count("*").alias("n_points"),
            max_by("cluster_id", "layer").alias("cluster_id"),
            _color_slot(F.max("layer") - 1),
        )
    )


def sample_evenly(points: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` points per cluster, evenly spaced in ``point_id`` order.

    Each cluster's weights sum to its size. Points are first counted per ``point_id`` range, so only
    the ranges that contain a sampled point need to be sorted.
    """

    def next_sample_offset(offset_sql):
        # Sample i is at zero-based offset i * n div sample_size.
        return expr(
            f"(({offset_sql}) * {sample_size} + _n - 1) div _n * _n div {sample_size}"
        )

    id_span = F.max("point_id").cast("decimal(20)") - F.min("point_id") + 1
    n_ranges = least(ceil(count("*") / _POINTS_PER_RANGE), lit(_MAX_RANGES))
    clusters = points.groupBy(*CLUSTER_KEYS).agg(
        count("*").alias("_n"),
        least(floor(log2(id_span / n_ranges)), lit(63)).cast("int").alias("_bits"),
    )
    bucketed = lookup_join(points, clusters, CLUSTER_KEYS).withColumn(
        "_part", expr("point_id >> _bits")
    )

    range_keys = [*CLUSTER_KEYS, "_part"]
    running_window = Window.partitionBy(*CLUSTER_KEYS).orderBy("_part")
    sampled_ranges = (
        bucketed.groupBy(*range_keys, "_n")
        .count()
        .withColumn("_before", F.sum("count").over(running_window) - col("count"))
        .filter(next_sample_offset("_before") < col("_before") + col("count"))
        .select(*range_keys, "_before")
    )
    numbered = add_group_row_number(
        lookup_join(bucketed, sampled_ranges, range_keys),
        range_keys,
        ["point_id"],
        "_place",
    )
    offset_sql = "_before + _place - 1"
    weight = col("_n") / least("_n", lit(sample_size))
    sampled = numbered.filter(next_sample_offset(offset_sql) == expr(offset_sql))
    return sampled.select(*points.columns, weight.alias("weight"))


def _add_series_index(clusters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Replace the ``seq`` of each cluster's first point with ``series_idx`` and ``color_slot``."""
    if by:
        numbered = add_group_row_number(clusters, by, ["seq"], "_place")
    else:
        numbered = add_row_number(clusters, ["seq"], "_place")
    index = col("_place") - 1
    return numbered.select(
        *clusters.drop("seq").columns,
        index.cast("int").alias("series_idx"),
        _color_slot(index),
    )


def _color_slot(index: Column) -> Column:
    return (index % N_COLORS).cast("int").alias("color_slot")


def _pixel_index(axis: str, resolution: int) -> Column:
    low = col(f"min_{axis}")
    high = col(f"max_{axis}")
    scaled = when(
        high > low, floor((col(axis) - low) / (high - low) * resolution)
    ).otherwise(0)
    return least(scaled, lit(resolution - 1)).cast("int")
