"""Small synthetic corpora for tests."""

import os
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers

from lexmast.llm.tokens import DEFAULT_VOCABULARY

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = "row kept shard ids key score toxic words window findings component contaminated".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "... 123 !!!",
    "Tied text, twice.",
    "Tied text, twice.",
    "ÀÉ ΣΑΣ İstanbul straße é J̌ a b c d \x1c\x85 \x00 2×. é. À! 中文。😀!",
    "it's O'Neil's <|endoftext|> <|ENDOFTEXT|> x≮ a≠ 'll.'re",
    "y" * 30_000,
]


def generate_text(seed: int, n_words: int, n_distinct: int = 3_000) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(n_distinct) for _ in range(n_words))
    words = (
        "".join("ka lo mi nu pe ra si to vu ze".split()[int(d)] for d in str(n))
        for n in word_ids
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, extreme IDs, a duplicate and all nulls."""
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)]),
        (-(2**63), "first"),
        (2**63 - 1, "last"),
    ]
    return [*rows, rows[5], (None, None)]


def make_dataframe(spark, rows, n_partitions: int = 3):
    """Build a DataFrame of ``SCHEMA`` plus ``CONFLICTING_COLUMNS``. Rows may omit trailing fields."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("clash", len(table)))
    return spark.createDataFrame(table).repartition(n_partitions)


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(text: str | None, name: str = DEFAULT_VOCABULARY) -> list[int]:
    """Return reference token IDs by encoding the whole text with the ``tokenizers`` library."""
    return _library(name).encode(text or "", add_special_tokens=False).ids


@cache
def _library(name):
    return tokenizers.Tokenizer.from_file(vocabulary_path(name))
