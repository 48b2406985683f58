"""Detect and drop documents that overlap with a benchmark, using the positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    isnull,
    lit,
    sort_array,
)

from lexmast.llm.phrase_index import PhraseIndex
from lexmast.llm.rows import join_by_doc_id
from lexmast.scratch import new_scratch_path

_ROW_KEYS = ["segment", "origin"]


def build_contamination_report(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per indexed row.

    A word is a hit if it is inside a match of ``window_words`` consecutive words of a benchmark
    item, or of the entire item if that is shorter. A document is contaminated if it has at least
    one hit and at least ``min_percent`` percent of its words are hits. Null and empty texts have no
    words, in both documents and items. Duplicate documents each get a row, while duplicate items
    count once. An item with a null ``item_id`` produces hits but is omitted from ``item_ids``. If
    the benchmark is empty, no document is contaminated.
    """
    preceding_window = (
        Window.partitionBy(_ROW_KEYS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = col("end") - greatest("start", F.max("end").over(preceding_window))
    hits = (
        index.search(benchmark, window_words, slop)
        .withColumn("n_hit", greatest(n_new_hits, lit(0)))
        .groupBy(_ROW_KEYS)
        .agg(F.sum("n_hit").alias("n_hit"), collect_set("item_id").alias("item_ids"))
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        index.documents()
        .join(hits, _ROW_KEYS, "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **report_options
) -> DataFrame:
    """Drop rows whose ``doc_id`` is flagged by ``build_contamination_report``, keeping all columns.

    Rows with a null ``doc_id`` can't be joined to the report, so they are dropped too.
    """
    documents = documents.dropna(subset="doc_id")
    index = PhraseIndex.build(
        documents, new_scratch_path(documents.sparkSession, "phrase-index")
    )
    contaminated_ids = (
        build_contamination_report(index, benchmark, **report_options)
        .filter("contaminated")
        .select("doc_id", "contaminated")
    )
    return (
        join_by_doc_id(documents, contaminated_ids.distinct())
        .filter(isnull("contaminated"))
        .select("row.*")
    )
