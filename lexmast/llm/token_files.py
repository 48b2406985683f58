"""Compressed token files: a corpus's token ids in ``doc_id`` order, stored as range-coded blocks.

A directory holds one Parquet file per shard, and the file names sort in corpus order. Each row is
an independently decodable block of whole documents; see ``range_coder`` for the binary format of
``code``. Parquet is only the container format, which lets Spark commit the files safely to any
storage backend and read them in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from lexmast import settings
from lexmast.llm.arrays import lengths_to_offsets, from_binary, to_binary
from lexmast.llm.range_coder import CorruptBlockError, decode, encode
from lexmast.llm.texts import rebatch_by_bytes
from lexmast.llm.token_stream import SHARD_BYTES, tokenize_into_shards
from lexmast.llm.tokens import Tokenizer
from lexmast.operators.joins import lookup_join

BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "code": pa.binary(),
    }
)

# Each row is megabytes in size, so row groups must be flushed after only a few rows.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write(
    documents: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    block_ids: int = 2**21,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each full text, append ``end_id`` and write compressed blocks to a new directory.

    A null or empty text is encoded as just ``end_id``. Rows are not deduplicated, and a null
    ``doc_id`` sorts first. A block ends with the document that brings it to about ``block_ids``
    ids, so a very long text produces a larger block. An empty input writes a directory with no
    blocks.
    """
    settings.require_positive(block_ids=block_ids, shard_bytes=shard_bytes)
    dtype = tokenizer.dtype

    def compress(batches):
        start = 0
        for table in rebatch_by_bytes(batches, "ids", block_ids * dtype.itemsize):
            ids, offsets = from_binary(table["ids"], dtype)
            block = {
                "shard": table["shard"][0].as_py(),
                "start_in_shard": start,
                "n_ids": len(ids),
                "doc_ids": table["doc_id"].to_pylist(),
                "lengths": np.diff(offsets),
                "code": encode(ids),
            }
            yield pa.RecordBatch.from_pylist([block], BLOCK_SCHEMA)
            start += len(ids)

    tokenized_df = tokenize_into_shards(documents, tokenizer, end_id, shard_bytes)
    blocks_df = tokenized_df.mapInArrow(compress, from_arrow_schema(BLOCK_SCHEMA))
    blocks_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files into ``doc_id``, ``start``, ``n_tokens`` and ``ids``, without a shuffle.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. A corrupt block fails the read.
    """
    blocks_df = spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(path)
    shard_sizes = (
        blocks_df.groupBy("shard")
        .agg(F.sum("n_ids").alias("n"))
        .toArrow()
        .sort_by("shard")
    )
    shard_offsets = pa.table(
        {
            "shard": shard_sizes["shard"],
            "start": lengths_to_offsets(shard_sizes["n"].to_numpy())[:-1],
        }
    )
    return (
        lookup_join(blocks_df, shard_offsets, ["shard"])
        .select(col("start") + col("start_in_shard"), "doc_ids", "lengths", "code")
        .mapInArrow(_decompress, "doc_id long, start long, n_tokens long, ids binary")
    )


def _decompress(batches):
    for batch in batches:
        for start, doc_ids, lengths, payload in zip(*batch.columns):
            ids = decode(payload.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError("a block's documents do not add up to its ids")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": to_binary(ids, offsets),
                }
            )
