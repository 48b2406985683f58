"""A checkpointed pipeline that resumes after the last completed stage.

Each stage writes its output to a new directory and is complete once that directory is committed to
the journal. Partial output from an interrupted stage is never read.
"""

import logging
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from lexmast.sources.stored import Journal
from lexmast.sources.tables import create_table

_log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


class StagedRun:
    """A resumable run that stores stage outputs under ``path``. Concurrent runs are not supported.

    Args:
        inputs: Scans of all the tables that the stages read. If their files have changed since a
            stage was stored, ``ValueError`` is raised so that results never mix input versions.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: Sequence[DataFrame]):
        self._spark, self._path = spark, path
        self._journal = Journal(spark, f"{path}/journal")
        self._inputs = [_fingerprint_files(df) for df in inputs]
        state = self._journal.latest() or {"inputs": self._inputs, "stages": []}
        if state["inputs"] != self._inputs:
            raise ValueError(
                f"{path} holds a run over other input files; choose a new folder"
            )
        self._finished = state["stages"]

    def apply(self, df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
        """Return the final output, running from the first stage whose name differs from the journal."""
        for index, (name, transform) in enumerate(stages):
            if index >= len(self._finished) or self._finished[index]["name"] != name:
                finished = [*self._finished[:index], self._store(name, transform, df)]
                self._journal.append({"inputs": self._inputs, "stages": finished})
                self._finished = finished
            result = self._finished[index]
            _log.info("%(name)s gave %(n_rows)d rows in %(seconds).0f s", result)
            reader = self._spark.read.schema(StructType.fromJson(result["schema"]))
            df = reader.parquet(f"{self._path}/{result['folder']}")
        return df

    def row_counts(self) -> dict[str, int]:
        """Return the output row count of each completed stage, in order."""
        return {result["name"]: result["n_rows"] for result in self._finished}

    def _store(
        self, name: str, transform: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> dict:
        folder = f"{name}-{uuid.uuid4().hex}"
        start_time = time.monotonic()
        output_df = create_table(transform(df), f"{self._path}/{folder}")
        return {
            "name": name,
            "folder": folder,
            "schema": output_df.schema.jsonValue(),
            "n_rows": output_df.count(),
            "seconds": time.monotonic() - start_time,
        }


def _fingerprint_files(df: DataFrame) -> int:
    """Hash a table's file paths, sizes and modification times without reading data columns."""
    metadata = df.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return (
        df.select(file_hash.alias("facts")).distinct().agg(bit_xor("facts")).first()[0]
        or 0
    )
