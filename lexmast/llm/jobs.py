"""Jobs that run each operator on a Parquet table and write a new table, model file or token store.

Filtering jobs preserve the input schema, so they can be chained in any order. Paths are validated
before any work starts, and no job overwrites an existing output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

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
from lexmast.llm.packing import PackingCosts, SequencePacker
from lexmast.llm.token_rollup import TokenRollup
from lexmast.llm.tokens import Tokenizer
from lexmast.sources import files


def fit_language(
    spark: SparkSession, input_path: str, output_path: str, **parameters
) -> None:
    """Train a language identification model on the documents with a lang label, and save it."""
    language.fit(_read_input(spark, input_path, output_path), **parameters).save(
        spark, output_path
    )


def fit_toxicity(
    spark: SparkSession, input_path: str, output_path: str, labels_path: str
) -> None:
    """Train a toxicity model using a label table with doc_id and toxic columns, and save it."""
    documents = _read_input(spark, input_path, output_path)
    toxicity.fit(documents, _read_input(spark, labels_path, output_path)).save(
        spark, output_path
    )


def fit_secrets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    reviewed: bool = False,
    **parameters,
) -> None:
    """Train the credential detector on documents or on reviewed findings, and save it."""
    input_df = _read_input(spark, input_path, output_path)
    examples = input_df if reviewed else secret_scan.bootstrap_examples(input_df)
    secret_scan.fit(examples, **parameters).save(spark, output_path)


def filter_language(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    **parameters,
) -> None:
    """Keep the documents that a saved model classifies as one of the target languages."""
    documents = _read_input(spark, input_path, output_path)
    model = language.LanguageModel.load(spark, model_path)
    if unknown := set(parameters.get("languages") or ()) - set(model.languages):
        raise ValueError(
            f"the model has not learned {min(unknown)}; it knows {model.languages}"
        )
    language.filter_by_language(documents, model, **parameters).write.parquet(
        output_path
    )


def filter_toxicity(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    threshold: float = 0.7,
) -> None:
    """Keep the documents that a saved model scores below the threshold."""
    documents = _read_input(spark, input_path, output_path)
    score = toxicity.ToxicityModel.load(spark, model_path).score("text")
    documents.filter(score < threshold).write.parquet(output_path)


def redact_secrets(
    spark: SparkSession, input_path: str, output_path: str, model_path: str
) -> None:
    """Replace the credentials found by a saved detector with a placeholder."""
    documents = _read_input(spark, input_path, output_path)
    detector = secret_scan.Detector.load(spark, model_path)
    secret_scan.redact(documents, detector).write.parquet(output_path)


def deduplicate(
    spark: SparkSession, input_path: str, output_path: str, **parameters
) -> None:
    """Remove exact and near-duplicates, keeping the document with the lowest ID in each cluster."""
    documents = _read_input(spark, input_path, output_path)
    near_duplicates.drop(documents, **parameters).write.parquet(output_path)


def decontaminate(
    spark: SparkSession, input_path: str, output_path: str, benchmark_path: str, **rule
) -> None:
    """Drop the documents that overlap with items in a benchmark table."""
    documents = _read_input(spark, input_path, output_path)
    benchmark = _read_input(spark, benchmark_path, output_path)
    decontamination.drop_contaminated(documents, benchmark, **rule).write.parquet(
        output_path
    )


def group_vectors(
    spark: SparkSession, input_path: str, output_path: str, **parameters
) -> None:
    """Write each embedding's links, its near-duplicate cluster, and whether it is retained."""
    embeddings = _read_input(spark, input_path, output_path)
    embedding_duplicates.find(embeddings, **parameters).write.parquet(output_path)


def scan_licenses(
    spark: SparkSession, input_path: str, output_path: str, **parameters
) -> None:
    """Detect the license notices in each document."""
    licenses.detect_licenses(
        _read_input(spark, input_path, output_path), **parameters
    ).write.parquet(output_path)


def count_tokens(
    spark: SparkSession,
    state_path: str,
    batch_id: str,
    input_path: str | None = None,
    deletes_path: str | None = None,
    vocabularies: Sequence[str | None] = (None,),
) -> DataFrame:
    """Commit a batch of document upserts and deletes, and return the updated token totals."""
    if input_path is None and deletes_path is None:
        raise ValueError("a batch needs documents or deletes")
    upserts, deletes = (
        path and spark.read.parquet(path) for path in (input_path, deletes_path)
    )
    tokenizers = [Tokenizer(spark, path) for path in vocabularies] if input_path else []
    rollup = TokenRollup(spark, state_path)
    rollup.commit(batch_id, upserts, tokenizers, deletes)
    return rollup.totals()


def pack(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    end_id: int,
    vocabulary: str | None = None,
    pad_id: int = 0,
    **costs,
) -> None:
    """Pack the documents, in order, into padded training sequences."""
    documents = _read_input(spark, input_path, output_path)
    packer = SequencePacker(Tokenizer(spark, vocabulary), end_id, PackingCosts(**costs))
    packer.sequences(documents, pad_id).write.parquet(output_path)


def write_tokens(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    end_id: int,
    vocabulary: str | None = None,
) -> None:
    """Write the documents' token IDs as compressed, checksummed blocks."""
    documents = _read_input(spark, input_path, output_path)
    token_files.write(documents, output_path, Tokenizer(spark, vocabulary), end_id)


def read_tokens(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Decode a token store into one row of token IDs per document, verifying every block."""
    validate_paths(spark, input_path, output_path)
    token_files.read(spark, input_path).write.parquet(output_path)


def validate_paths(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    state_path: str | None = None,
) -> None:
    """Raise if the input is missing, the output already exists, or one path contains another."""
    files.require_input_exists(spark, input_path)
    files.require_disjoint_paths(spark, input_path, output_path, state_path)
    if files.exists(spark, output_path):
        raise FileExistsError(f"the output {output_path} exists already")


def _read_input(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    validate_paths(spark, input_path, output_path)
    return spark.read.parquet(input_path)
