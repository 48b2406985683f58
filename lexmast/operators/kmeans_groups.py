"""Per-group planar k-means for many groups whose sizes may be heavily skewed."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from lexmast import settings
from lexmast.functions.geo import PLANE
from lexmast.operators import kmeans
from lexmast.operators.joins import cogroup, lookup_join
from lexmast.operators.lloyd import centers_to_table, fit_block
from lexmast.operators.point_blocks import Block
from lexmast.operators.ranking import add_row_number
from lexmast.operators.sizing import (
    get_bucket_count,
    materialize_and_count,
    get_task_count,
)
from lexmast.scratch import checkpoint

_GROUP_COLUMN = "_group"
_CENTER_SCHEMA = "cluster_id long, lat double, lon double, n_points long, weight long"


def fit_per_group(
    points: DataFrame, seeds: DataFrame, keys: Sequence[str], iterations: int = 10
) -> DataFrame:
    """Return the centers of each group, as ``kmeans.fit`` would. ``keys`` must be non-null.

    Small groups are hashed into buckets, and one task runs all iterations for a bucket after a
    single shuffle. Groups larger than the average rows per task use ``kmeans.fit``, which
    distributes them over all tasks.
    """
    settings.require_positive(iterations=iterations)
    spark, seeds = points.sparkSession, checkpoint(seeds)
    group_sizes = checkpoint(
        points.select(*keys).union(seeds.select(*keys)).groupBy(*keys).count()
    )
    n_rows, max_group_size = (
        n or 0 for n in group_sizes.agg(F.sum("count"), F.max("count")).first()
    )
    rows_per_task = n_rows // get_task_count(spark, n_rows)
    n_buckets = get_bucket_count(spark, n_rows)
    if max_group_size <= rows_per_task:
        return _fit_group_batches(points, seeds, keys, iterations, n_buckets)

    large_groups = group_sizes.filter(col("count") > rows_per_task)
    large_groups = checkpoint(
        large_groups.select(*keys, monotonically_increasing_id().alias(_GROUP_COLUMN))
    )
    inputs = [lookup_join(df, large_groups, keys, "left") for df in (points, seeds)]
    small_inputs = [
        df.filter(isnull(_GROUP_COLUMN)).drop(_GROUP_COLUMN) for df in inputs
    ]
    large_inputs = [df.filter(isnotnull(_GROUP_COLUMN)) for df in inputs]
    large_centers = lookup_join(
        kmeans.fit(*large_inputs, iterations, by=_GROUP_COLUMN),
        large_groups,
        [_GROUP_COLUMN],
    )
    small_centers = _fit_group_batches(*small_inputs, keys, iterations, n_buckets)
    return small_centers.unionByName(large_centers.drop(_GROUP_COLUMN))


def replicate_seeds(groups: DataFrame, seeds: DataFrame) -> DataFrame:
    """Replicate all ``seeds`` for each of the distinct ``groups``, for use in a grouped fit."""
    groups, n_groups = materialize_and_count(
        add_row_number(groups, groups.columns, _GROUP_COLUMN)
    )
    replicated = seeds.withColumn(
        _GROUP_COLUMN, explode(sequence(lit(1), lit(n_groups).cast("long")))
    )
    return lookup_join(replicated, groups, [_GROUP_COLUMN]).drop(_GROUP_COLUMN)


def _fit_group_batches(
    points: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str],
    iterations: int,
    n_buckets: int,
) -> DataFrame:
    keys, layout = list(keys), kmeans.center_layout(seeds, _GROUP_COLUMN)

    def fit_bucket(point_rows: pa.Table, seed_rows: pa.Table) -> pa.Table:
        groups = point_rows.group_by(keys, use_threads=False).aggregate([])
        group_ids = groups.append_column(
            _GROUP_COLUMN, [pa.array(range(len(groups)), pa.int64())]
        )
        block = Block.of(point_rows.join(group_ids, keys, use_threads=False), layout)
        seed_sites = layout.sites(
            seed_rows.join(group_ids, keys, join_type="inner", use_threads=False)
        )
        centers = centers_to_table(
            *fit_block(block, seed_sites, iterations, PLANE), layout
        )
        for key in keys:
            centers = centers.append_column(
                key, groups[key].take(centers[_GROUP_COLUMN])
            )
        return centers.drop_columns(_GROUP_COLUMN)

    # Equal keys only hash to the same bucket if they have the same type on both sides.
    seeds = seeds.withColumns(
        {key: col(key).cast(points.schema[key].dataType) for key in keys}
    )
    bucket = pmod(xxhash64(*keys), lit(n_buckets)).alias("_bundle")
    inputs = points.select(*keys, *PLANE.axes, bucket), seeds.select("*", bucket)
    schema = f"{points.select(keys).schema.toDDL()}, {_CENTER_SCHEMA}"
    return cogroup(*inputs, ["_bundle"]).applyInArrow(fit_bucket, schema)
