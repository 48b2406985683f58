"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All stages but the last preserve the input
columns; the last returns the sequence segments with their token ids. Every stage processes full
texts of any length, ignores columns it doesn't reference, and returns an empty DataFrame for empty
input.
"""

import argparse
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from lexmast.cli import run_command
from lexmast.llm import decontamination, jobs, language, near_duplicates, secret_scan
from lexmast.llm.packing import SequencePacker
from lexmast.llm.queries import read
from lexmast.llm.stages import StagedRun
from lexmast.llm.tokens import Tokenizer
from lexmast.scratch import new_scratch_path

EOS_TOKEN_ID = 2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language can't be confidently identified.

    The model is trained on the rows with a ``lang`` label and applied to all rows. If no row is
    labeled, every text containing a letter is kept. Null and empty texts are dropped, and duplicate
    rows are kept or dropped together.
    """
    return language.filter_by_language(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Null texts and texts without words never count as duplicates and are kept. One row is kept per
    ``doc_id``, and rows with a null ``doc_id`` are dropped.
    """
    return near_duplicates.drop(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the ``benchmark`` table in ``sf_dir``.

    Null and empty texts have no overlap and are kept. Rows sharing a ``doc_id`` are all dropped if
    any of them is contaminated. Rows with a null ``doc_id`` are also dropped.
    """
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, since the rest of the document is still usable.

    No rows are dropped, and ``n_chars`` is updated to the redacted length. Null texts stay null.
    """
    return secret_scan.redact(
        docs, secret_scan.fit(secret_scan.bootstrap_examples(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents, in order, into sequences of at most 4,096 tokens.

    Every row is treated as a document, including duplicates. A null or empty text yields only the
    EOS token, and a null ``doc_id`` sorts first.
    """
    segments = SequencePacker(Tokenizer(spark), EOS_TOKEN_ID).pieces(docs)
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, state_path: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, checkpointing each one as Parquet.

    A rerun with the same ``state_path`` and input resumes after the last completed stage.
    """
    docs = read(spark, sf_dir, "documents")
    benchmark = read(spark, sf_dir, "benchmark")
    runner = StagedRun(
        spark, state_path or new_scratch_path(spark, "pipeline"), [docs, benchmark]
    )
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return runner.apply(docs, stages)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the pipeline from the command line and return its exit code."""

    def run_job(spark, input_path, output_path, state_path):
        jobs.validate_paths(spark, input_path, output_path, state_path)
        run(spark, input_path, state_path).write.parquet(output_path)

    parser = argparse.ArgumentParser(description=__doc__)
    parser.set_defaults(job=run_job)
    add_arg = parser.add_argument
    add_arg(
        "--input",
        dest="input_path",
        required=True,
        help="holds documents and benchmark",
    )
    add_arg(
        "--output",
        dest="output_path",
        required=True,
        help="a new folder for the packed pieces",
    )
    add_arg(
        "--state",
        dest="state_path",
        help="keep finished stages here, to go on after a stop",
    )
    return run_command(parser, arguments)


if __name__ == "__main__":
    sys.exit(main())
