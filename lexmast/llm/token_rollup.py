"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

Each batch of changes becomes ledger entries: a negative entry retracts a document's previous
counts, and a positive entry counts its new text. The entries are then added to the stored totals,
so a batch tokenizes only its own texts and a delete needs only the id. Ledger files are sorted by
id, which lets a batch skip data outside its own id range.

Storage is append-only. A batch is committed by its journal entry, and batch ids already in the
journal are skipped, so commits are idempotent and can be retried after a failure at any point.
"""

import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    lit,
    octet_length,
    struct,
)

from lexmast.llm.tokens import Tokenizer
from lexmast.operators.joins import lookup_join
from lexmast.operators.ranking import max_row_per_key
from lexmast.scratch import checkpoint
from lexmast.sources.stored import Journal

_log = logging.getLogger(__name__)

GROUP_KEYS = ["source", "lang", "tokenizer_version"]
MEASURES = ["n_documents", "n_tokens", "n_bytes"]

_TOTALS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in GROUP_KEYS), *(f"{name} long" for name in MEASURES)]
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


class TokenRollup:
    """Token totals stored under ``path``. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._journal = Journal(spark, f"{path}/journal")

    def totals(self) -> DataFrame:
        """Return ``MEASURES`` per non-empty ``GROUP_KEYS`` group; empty before the first batch."""
        return self._scan(self._state()["totals"], _TOTALS_SCHEMA)

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return self._state()["batches"]

    def commit(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        tokenizers: Sequence[Tokenizer] = (),
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return ``True``, or return ``False`` if its id is already committed.

        A null text has no tokens, and a null source or language forms its own group. Rows without
        a ``doc_id`` are ignored. Rows are deduplicated by ``doc_id``, keeping the one with the most
        tokens and breaking ties by greatest byte count, source and language. Deleting an unknown
        document is a no-op, and a delete takes precedence over an upsert in the same batch. An
        empty batch is recorded without changing the totals.

        Args:
            upserts: New or updated documents, with ``doc_id``, ``text``, ``source`` and ``lang``.
                Their previous counts are replaced only for the given ``tokenizers``.
            deletes: The ``doc_id`` of each document to remove, across all tokenizers.
        """
        if upserts is not None and not tokenizers:
            raise ValueError("upserts need at least one tokenizer")
        state = self._state()
        if batch_id in state["batches"]:
            _log.info("%s has the batch %s already", self._path, batch_id)
            return False
        ledger = self._scan(state["ledger"], _ENTRIES_SCHEMA)
        entries_path = self._store_entries(
            self._entries(ledger, upserts, tokenizers, deletes)
        )
        delta_df = self._scan([entries_path], _TOTALS_SCHEMA)
        totals_path = self._store(
            _sum_entries(
                self._scan(state["totals"], _TOTALS_SCHEMA).unionByName(delta_df),
                GROUP_KEYS,
            ),
            "totals",
        )
        self._journal.append(
            {
                "batches": [*state["batches"], batch_id],
                "ledger": [*state["ledger"], entries_path],
                "totals": [totals_path],
            }
        )
        return True

    def compact(self) -> None:
        """Compact the ledger to one entry per live document and tokenizer to reduce later scans."""
        state = self._state()
        live_entries = _sum_entries(
            self._scan(state["ledger"], _ENTRIES_SCHEMA), ["doc_id", *GROUP_KEYS]
        )
        self._journal.append(state | {"ledger": [self._store_entries(live_entries)]})

    def _entries(self, ledger, upserts, tokenizers, deletes) -> DataFrame:
        empty_df = self._scan([], _ENTRIES_SCHEMA)
        changes = [
            df.select(col("doc_id").cast("long"), lit(is_deleted).alias("is_deleted"))
            for df, is_deleted in ((empty_df, False), (upserts, False), (deletes, True))
            if df is not None
        ]
        changed_ids = reduce(DataFrame.unionByName, changes).groupBy("doc_id")
        changed_ids = checkpoint(
            changed_ids.agg(F.max("is_deleted").alias("is_deleted"))
        )
        min_id, max_id = changed_ids.agg(F.min("doc_id"), F.max("doc_id")).first()
        ledger = ledger.filter(col("doc_id").between(lit(min_id), lit(max_id)))

        is_recounted = col("tokenizer_version").isin(
            [tokenizer.version for tokenizer in tokenizers]
        )
        stale_entries = lookup_join(ledger, changed_ids, ["doc_id"]).filter(
            col("is_deleted") | is_recounted
        )
        retractions = _sum_entries(stale_entries, ["doc_id", *GROUP_KEYS]).withColumns(
            {name: -col(name) for name in MEASURES}
        )
        if upserts is None:
            return retractions
        additions = _count_tokens(upserts, tokenizers).join(
            changed_ids.filter("is_deleted"), "doc_id", "anti"
        )
        return retractions.unionByName(additions)

    def _state(self) -> dict:
        return self._journal.latest() or {"batches": [], "ledger": [], "totals": []}

    def _store_entries(self, entries: DataFrame) -> str:
        return self._store(entries.sortWithinPartitions("doc_id"), "ledger")

    def _store(self, df: DataFrame, subdir: str) -> str:
        rel_path = f"{subdir}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._path}/{rel_path}")
        return rel_path

    def _scan(self, rel_paths: list[str], schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *[f"{self._path}/{rel_path}" for rel_path in rel_paths]
        )


def _count_tokens(documents: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return a positive entry per document and tokenizer, counting tokens before any shuffle."""
    counts = [
        struct(
            lit(tokenizer.version).alias("tokenizer_version"),
            tokenizer.count("text").alias("n_tokens"),
        )
        for tokenizer in tokenizers
    ]
    entries = documents.dropna(subset="doc_id").select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(1).cast("long").alias("n_documents"),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        array(*counts).alias("counts"),
    )
    entries = entries.select("*", inline_outer("counts")).drop("counts")
    return max_row_per_key(
        entries, ["doc_id", "tokenizer_version"], ["n_tokens", "n_bytes"]
    )


def _sum_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    totals_df = entries.groupBy(keys).agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )
    return totals_df.filter(col("n_documents") != 0)
