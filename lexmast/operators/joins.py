"""Equi-joins that handle skewed join keys."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from lexmast import settings
from lexmast.operators.sizing import Rows, to_dataframe
from lexmast.scratch import checkpoint

_log = logging.getLogger(__name__)

SALT_COLUMN = "_salt"


def lookup_join(
    df: DataFrame, lookup: Rows, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key; ``how`` is inner or left.

    The lookup table is materialized once and its size is measured. If it is within the broadcast
    limits, it is broadcast and ``df`` isn't shuffled. Otherwise, the join is salted on the hot
    keys of ``df``.
    """
    spark = df.sparkSession
    lookup, n_keys, n_bytes = _materialize_and_measure(lookup)
    lookup = to_dataframe(spark, lookup)
    within_row_limit = n_keys <= settings.max_broadcast_rows(spark)
    if within_row_limit and n_bytes <= settings.max_broadcast_bytes(spark):
        return df.join(broadcast(lookup), list(keys), how)
    _log.info(
        "%d values of %s are too many to broadcast, so rows are shuffled", n_keys, keys
    )
    df, lookup = salt_hot_keys(df, lookup, keys, settings.rows_per_task(spark))
    return df.join(lookup, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames on ``keys``, even if they share lineage."""
    # toDF gives the right side's columns new expression ids, avoiding self-join ambiguity.
    return left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))


def salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides, targeting ``rows_per_salt`` rows per key and salt.

    A hot key's rows in ``skewed_df`` are distributed over several salts, and its rows in
    ``other_df`` are replicated for each salt. All other keys get salt 0 and aren't replicated.
    """
    hot_keys = _find_hot_keys(skewed_df, keys, rows_per_salt)
    join_condition = [col(key).eqNullSafe(col("_hot")[key]) for key in keys]
    n_salts = coalesce("_n_salts", lit(1))
    # Unlike a random salt, a hash is deterministic across task retries. The partition id spreads
    # duplicate rows over different salts.
    hashed_salt = pmod(xxhash64(spark_partition_id(), *skewed_df.columns), n_salts)
    exploded_salt = explode(sequence(lit(0), n_salts - 1))
    skewed_df, other_df = (
        df.join(broadcast(hot_keys), join_condition, "left").select(
            *df.columns, salt.alias(SALT_COLUMN)
        )
        for df, salt in ((skewed_df, hashed_salt), (other_df, exploded_salt))
    )
    return skewed_df, other_df


def _materialize_and_measure(table: Rows) -> tuple[Rows, int, int]:
    """Return the materialized table, its row count and its estimated variable-width bytes."""
    if not isinstance(table, DataFrame):
        return table, len(table), table.nbytes
    table = checkpoint(table)
    row_bytes = lit(0).cast("long")
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary") or dtype.endswith(">"):
            row_bytes += coalesce(octet_length(col(name).cast("string")), lit(0))
    n_rows, n_bytes = table.agg(count("*"), F.sum(row_bytes)).first()
    return table, n_rows, n_bytes or 0


def _find_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_salt: int) -> DataFrame:
    """Return the keys that need multiple salts, keeping the hottest up to the broadcast limit."""
    n_salts = ceil(col("count") / rows_per_salt)
    return checkpoint(
        df.groupBy(*keys)
        .count()
        .select(struct(*keys).alias("_hot"), n_salts.alias("_n_salts"))
        .where(col("_n_salts") > 1)
        .orderBy(desc("_n_salts"))
        .limit(settings.max_broadcast_rows(df.sparkSession))
    )
