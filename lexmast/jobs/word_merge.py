"""A persisted word count table, updated incrementally without reprocessing earlier batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, unix_micros

from lexmast.functions.dates import utc_date
from lexmast.functions.text import words
from lexmast.sources.stored import MergedTable


class WordCountTable:
    """Each word's ``count``, and the ``first_day`` and ``last_day`` on which it was ingested."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "word string, count long, first_day date, last_day date"
        self.stored = MergedTable(spark, path, schema, ["word"], _merge_word_counts)

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Merge the unprocessed rows of a batch with ``line`` and ``landed_at`` columns.

        A batch can be resubmitted after an interrupted merge or because it has grown. Only rows
        after its ``landed_at`` high-water mark are then added. If the number of earlier rows has
        changed, the new ones can't be identified and ``ValueError`` is raised.
        """
        landed_us = unix_micros("landed_at")
        n_processed, watermark = self.stored.notes().get(batch_id, (0, None))
        is_new = lit(True) if watermark is None else landed_us > watermark
        n_lines, n_new, new_watermark = lines.agg(
            count("*"), count_if(is_new), F.max(landed_us)
        ).first()
        if n_lines - n_new not in (0, n_processed):
            raise ValueError(
                f"{n_processed} lines of {batch_id} are counted, but {n_lines - n_new} are that old"
            )
        if n_new or batch_id not in self.deliveries():
            new_lines = lines.filter(is_new).select(
                utc_date("landed_at").alias("day"), "line"
            )
            occurrences = new_lines.select(
                explode(words("line")).alias("word"),
                lit(1).alias("count"),
                col("day").alias("first_day"),
                col("day").alias("last_day"),
            )
            n_processed += n_new
            self.stored.apply(
                f"{batch_id}:{n_processed}",
                occurrences,
                {batch_id: (n_processed, new_watermark)},
            )

    def deliveries(self) -> list[str]:
        """Return the ids of the merged batches, oldest first."""
        return list(self.stored.notes())

    def read(self) -> DataFrame:
        """Return the word counts across all merged batches."""
        return self.stored.read()


def _merge_word_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        F.sum("count").alias("count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
