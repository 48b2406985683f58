"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

Signatures are computed map-side, without shuffling the text. Documents with identical shingle sets
are then deduplicated to the one with the lowest id, and only these representatives enter the join.
Every match is verified against the full shingle sets, which are recomputed only for the documents
that need them.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from lexmast import settings
from lexmast.llm.arrays import to_binary
from lexmast.llm.components import relabel
from lexmast.llm.hamming_join import BLOCK_SLOTS, HammingJoin
from lexmast.llm.minhash import MultiIndex, compute_shingle_sets, compute_signatures
from lexmast.llm.rows import join_by_doc_id
from lexmast.llm.texts import map_texts
from lexmast.operators.joins import lookup_join
from lexmast.scratch import checkpoint_to_parquet

MISS_RATE = 2e-6

# The join fills the executor heap, so keep the off-heap Arrow batches queued for Python small.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def find(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.75,
    index: MultiIndex | None = None,
    block_places: int = BLOCK_SLOTS,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per ``doc_id``, with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``similarity``.
    ``component_id`` is the lowest id in the component, and that document is marked ``kept``. A text
    that is null or has no words matches nothing. Rows that share a ``doc_id`` are treated as one
    document and counted in ``n_rows``; if their texts differ, the one with the most shingles is
    used. Rows with a null ``doc_id`` are dropped, and empty input returns no rows.

    Args:
        index: Defaults to the smallest index whose radius covers a pair at exactly ``similarity``
            with a false negative rate of at most ``MISS_RATE``. The rate is far lower for more
            similar pairs.
    """
    settings.require_positive(shingle_words=shingle_words, block_places=block_places)
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    index = index or MultiIndex.for_similarity(similarity, MISS_RATE)
    documents = documents.select(col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )

    with settings.defaults(documents.sparkSession, _SMALL_BATCH_CONF):
        signatures = _compute_document_signatures(documents, shingle_words, index)
        representatives = _deduplicate_shingle_sets(signatures)
        load_sets = partial(_load_sets, documents, shingle_words)
        exact_similarity = Fraction(similarity).limit_denominator()
        join = HammingJoin(
            representatives, index, exact_similarity, load_sets, block_places
        )
        components = join.components()

    digest_components = relabel(
        representatives.select("digest", "doc_id"), "doc_id", components, "component_id"
    )
    component_id = coalesce("component_id", "doc_id")
    return signatures.join(digest_components.drop("doc_id"), "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop(documents: DataFrame, **parameters) -> DataFrame:
    """Drop near-duplicates, returning one full row for each document that ``find`` marks ``kept``.

    Rows that share a ``doc_id`` are deduplicated to the one whose text sorts last. Only those rows
    are shuffled, provided the set of ids to drop is small enough to broadcast.
    """
    duplicates = find(documents, **parameters).filter(
        ~col("kept") | (col("n_rows") > 1)
    )
    duplicates = checkpoint_to_parquet(duplicates.select("doc_id", "kept"), "verdicts")
    flagged = join_by_doc_id(documents.dropna(subset="doc_id"), duplicates)
    rows = flagged.filter(isnull("kept")).select("row")
    if not duplicates.filter("kept").isEmpty():
        max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
        rows = rows.unionByName(
            flagged.filter("kept").groupBy("doc_id").agg(max_row).select("row")
        )
    return rows.select("row.*")


def _compute_document_signatures(
    documents: DataFrame, shingle_words: int, index: MultiIndex
) -> DataFrame:
    sketch_schema = "n_shingles long, digest binary, signature binary"
    sketch = map_texts(
        partial(_compute_sketches, shingle_words, index), "text", sketch_schema
    )
    summary = struct(sketch.alias("sketch"), xxhash64("text").alias("text_hash"))
    return checkpoint_to_parquet(
        documents.select("doc_id", summary.alias("text"))
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "text.text_hash", "text.sketch.*"),
        "signatures",
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(struct("doc_id", "n_shingles", "signature", "text_hash")).alias(
                "lowest"
            )
        )
        .select("digest", "lowest.*"),
        "originals",
    )


def _load_sets(
    documents: DataFrame, shingle_words: int, wanted: DataFrame
) -> DataFrame:
    shingle_sets = map_texts(
        lambda texts: to_binary(*compute_shingle_sets(texts, shingle_words)),
        "text",
        "binary",
    )
    rows = lookup_join(documents, wanted, ["doc_id"]).filter(
        col("text_hash") == xxhash64("text")
    )
    return rows.dropDuplicates(["doc_id"]).select(
        "doc_id", shingle_sets.alias("shingles")
    )


def _compute_sketches(
    shingle_words: int, index: MultiIndex, texts: pa.Array
) -> pa.Array:
    shingles, offsets = compute_shingle_sets(texts, shingle_words)
    symbols = compute_signatures(shingles, offsets, index.n_symbols)
    fields = {
        "n_shingles": np.diff(offsets),
        "digest": list(map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))),
        "signature": to_binary(symbols, np.arange(len(offsets)) * index.n_symbols),
    }
    return pa.record_batch(fields).to_struct_array()
