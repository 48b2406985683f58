"""Word statistics over a stream of book lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from lexmast.functions.dates import utc_date
from lexmast.operators.ranking import top_n_per_group
from lexmast.operators.words import count_words
from lexmast.scratch import checkpoint
from lexmast.streaming.job import StreamJob


class RunningWordCount(StreamJob):
    """Maintain a running ``count`` per ``word``. Each batch writes only the updated counts."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._counts = self._table(
            "counts", "word string, count long", ["word"], _get_latest_counts
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return count_words(stream)

    def store(self, batch: DataFrame, name: str) -> None:
        self._counts.apply(name, batch)

    def result(self) -> DataFrame:
        return self._counts.read()


class DailyTopWords(StreamJob):
    """Track the ``n`` most frequent words per scan date, counting duplicate lines once.

    Late and duplicate lines can arrive with unbounded delay, so there is no watermark. Counts only
    increase, so a day's top ``n`` can be recomputed from its previous top ``n`` and the words
    updated by the batch.
    """

    copy_keys = ("book_id", "line_no")

    def __init__(self, spark: SparkSession, path: str, n: int = 10):
        super().__init__(spark, path)

        def get_top_words(rows):
            counts = _get_latest_counts(rows.drop("place"))
            return top_n_per_group(counts, ["day"], [desc("count"), "word"], n)

        def sum_counts(rows):
            return rows.groupBy("day", "word").agg(F.sum("count").alias("count"))

        schema = "day date, word string, count long"
        self._counts = self._table("counts", schema, ["day", "word"], sum_counts)
        self._leaders = self._table(
            "top", f"{schema}, place int", ["day"], get_top_words
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        day = utc_date("scanned_at").alias("day")
        return stream.select(*self.copy_keys, "line", day).dropna()

    def store(self, batch: DataFrame, name: str) -> None:
        batch_counts = checkpoint(count_words(batch, by=["day"]))
        self._counts.apply(name, batch_counts)
        self._leaders.apply(name, self._counts.read(only=batch_counts))

    def result(self) -> DataFrame:
        return self._leaders.read().select("day", "place", "word", "count")


def _get_latest_counts(rows: DataFrame) -> DataFrame:
    """Return the latest count per key. Counts only increase, so the maximum is the latest."""
    return rows.groupBy(*rows.drop("count").columns).agg(F.max("count").alias("count"))
