"""Tokenize a corpus into a single stream in ``doc_id`` order, range-partitioned into shards."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from lexmast import settings
from lexmast.llm.arrays import lengths_to_offsets, to_binary
from lexmast.llm.texts import rebatch_by_bytes, estimate_row_bytes
from lexmast.llm.tokens import Tokenizer
from lexmast.operators.joins import lookup_join
from lexmast.scratch import checkpoint

SHARD_BYTES = 8 * 2**20


def tokenize_into_shards(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``shard``, ``doc_id`` and token ``ids``, terminated by ``end_id``.

    A shard is a ``doc_id`` range with about ``shard_bytes`` of text, and is one sorted partition of
    the result. Shard boundaries depend only on the data, so they are deterministic across runs and
    retries. A null ``doc_id`` sorts first, and ties are broken by ``ids``. Token ids are shuffled
    as bytes of ``tokenizer.dtype``; the text is never shuffled.
    """
    if not 0 <= end_id < tokenizer.n_ids:
        raise ValueError(f"the vocabulary has no id {end_id}")
    documents = documents.select(col("doc_id").cast("long"), "text")
    boundaries = _compute_shard_boundaries(documents, shard_bytes)

    def tokenize(batches):
        for table in rebatch_by_bytes(batches):
            ids, offsets = tokenizer.encode(table["text"].combine_chunks())
            terminated_ids = to_binary(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            sort_keys = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            shard = np.searchsorted(boundaries, sort_keys, side="right").astype(
                np.int32
            )
            encoded = pa.table(
                {"shard": shard, "doc_id": table["doc_id"], "ids": terminated_ids}
            )
            yield from encoded.to_batches()

    return (
        documents.mapInArrow(tokenize, "shard int, doc_id long, ids binary")
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("doc_id", "ids")
    )


def _compute_shard_boundaries(documents: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the minimum ``doc_id`` of every shard except the first.

    Shards are enlarged if their count would otherwise exceed the broadcast row limit.
    """
    doc_sizes = (
        documents.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.sum(estimate_row_bytes()).alias("n"))
    )
    doc_sizes = checkpoint(
        doc_sizes.repartitionByRange("doc_id").withColumn("part", spark_partition_id())
    )
    partition_sizes = (
        doc_sizes.groupBy("part").agg(F.sum("n").alias("n")).toArrow().sort_by("part")
    )
    *partition_offsets, total_bytes = lengths_to_offsets(
        partition_sizes["n"].to_numpy()
    ).tolist()
    max_shards = settings.max_broadcast_rows(documents.sparkSession)
    n_shards = min(math.ceil(total_bytes / shard_bytes), max_shards)
    if n_shards <= 1:
        return np.empty(0, np.int64)
    local_offset = F.sum("n").over(Window.partitionBy("part").orderBy("doc_id")) - col(
        "n"
    )
    shard_starts = (
        lookup_join(
            doc_sizes,
            pa.table({"part": partition_sizes["part"], "before": partition_offsets}),
            ["part"],
        )
        .withColumn(
            "shard",
            floor((col("before") + local_offset) / math.ceil(total_bytes / n_shards)),
        )
        .groupBy("shard")
        .agg(F.min("doc_id").alias("first"))
    )
    return np.sort(shard_starts.toArrow()["first"].to_numpy())[1:]
