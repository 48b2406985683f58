"""Queries that run each operator on the tables in a data directory and return auditable results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from lexmast.llm import (
    decontamination,
    embedding_duplicates,
    language,
    licenses,
    near_duplicates,
    secret_scan,
    token_files,
    toxicity,
)
from lexmast.llm.packing import SequencePacker
from lexmast.llm.phrase_index import PhraseIndex
from lexmast.llm.rows import in_fold
from lexmast.llm.tokens import Tokenizer
from lexmast.scratch import new_scratch_path
from lexmast.sources.tables import get_table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, table))


def token_file_digests(
    spark: SparkSession, data_dir: str, output: str | None = None, end_id: int = 1
) -> DataFrame:
    """Write the corpus as token files, then read them back as one row per document.

    Returns ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the document's token ids.
    """
    output = output or new_scratch_path(spark, "token-files")
    token_files.write(
        read(spark, data_dir, "documents"), output, Tokenizer(spark), end_id
    )
    return _with_ids_checksum(token_files.read(spark, output))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``n_shingles``, near-duplicate group and ``kept`` flag."""
    return near_duplicates.find(read(spark, data_dir, "documents")).drop("n_rows")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and score. A quarter are ``held_out`` from training."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    prediction = language.fit(documents.filter(~held_out)).identify("text")
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
        prediction["n_switches"].alias("n_switches"),
    )


def packed_pieces(spark: SparkSession, data_dir: str, end_id: int = 2) -> DataFrame:
    """Pack documents into 4,096-token sequences, and return each span's position and CRC-32."""
    pieces = SequencePacker(Tokenizer(spark), end_id).pieces(
        read(spark, data_dir, "documents")
    )
    return _with_ids_checksum(pieces)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Predict each document's ``score`` and label. A third are ``held_out`` from training."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    score = toxicity.fit(
        documents, read(spark, data_dir, "labels").filter(~held_out)
    ).score("text")
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.95, group and ``kept`` flag."""
    return embedding_duplicates.find(read(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of those matches, and all its spans.

    Spans are formatted as ``kind:start:end`` and cover the whole match, so the span of an
    assignment runs from its keyword to the end of its value.
    """
    documents = read(spark, data_dir, "documents")
    detector = secret_scan.fit(secret_scan.bootstrap_examples(documents))

    def filter_by_kind(*kinds):
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding):
        kind = finding["kind"]
        start = finding["match_start"]
        rank = array_position(lit(list(secret_scan.KINDS)), kind)
        return struct(
            start, rank, concat_ws(":", kind, start, finding["end"]).alias("span")
        )

    def format_spans(findings):
        return array_join(
            sort_array(transform(findings, to_sortable_span))["span"], ","
        )

    rule_kinds = [rule.kind for rule in secret_scan.RULES]
    return documents.select(
        "doc_id", detector.findings("text").alias("findings")
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ],
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Return each document's benchmark overlap in words, and a digest of the matched item ids."""
    index_path = index_path or new_scratch_path(spark, "phrase-index")
    index = PhraseIndex.build(read(spark, data_dir, "documents"), index_path)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.build_contamination_report(
        index, read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated ``licenses`` and coverage of the best-match notice."""
    detections = licenses.detect_licenses(read(spark, data_dir, "documents"))
    return detections.withColumn("licenses", array_join("licenses", ","))


def _with_ids_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
