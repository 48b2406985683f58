"""Test that the packed sequences reflect every pipeline stage. The test credential is fake."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpus


def _folder(path, documents_df, benchmark_texts):
    documents_df.selectExpr("*", "0L AS n_chars").write.parquet(
        f"{path}/documents.parquet"
    )
    benchmark = pa.table(
        {"item_id": range(len(benchmark_texts)), "text": benchmark_texts}
    )
    pq.write_table(benchmark, path / "benchmark.parquet")
    return str(path)


def test_only_clean_text_is_packed(spark, tmp_path):
    benchmark_text = corpus.generate_text(100, 30)
    secret_template = corpus.generate_text(101, 50) + ' token = "{}"'
    clean_texts = {n: corpus.generate_text(n, 200) for n in range(20)} | {
        20: corpus.generate_text(20, 9_000) + f" {benchmark_text}"
    }
    rejected_texts = [
        None,
        "",
        "12 + 34",
        clean_texts[1],
        clean_texts[2] + " and more",
        f"{corpus.generate_text(102, 50)} {benchmark_text}",
    ]
    rows = [
        *clean_texts.items(),
        (3, clean_texts[3]),
        (None, "no id"),
        (21, secret_template.format("0123456789abcdef01")),
    ]
    documents_df = corpus.make_dataframe(
        spark, [(*row, "aa") for row in [*rows, *enumerate(rejected_texts, 30)]]
    )
    # Add a deliberately corrupted document that is not valid UTF-8.
    malformed_df = documents_df.limit(1).selectExpr(
        "22L AS doc_id", "string(X'6f6464ff') AS text"
    )
    data_dir = _folder(
        tmp_path,
        documents_df.unionByName(malformed_df, allowMissingColumns=True),
        [benchmark_text],
    )

    tokens_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, data_dir).orderBy("sequence_id", "offset").collect()
    ):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = clean_texts | {21: secret_template.format("[SECRET]"), 22: "odd�"}
    assert list(tokens_by_doc.items()) == [
        (n, corpus.library_ids(text) + [2]) for n, text in expected.items()
    ]


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = _folder(tmp_path, corpus.make_dataframe(spark, []), ["some item"])
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [
        stage(spark, documents_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == documents_df.dtypes for result in results[:-1])


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        (
            "language_id",
            lambda rows: [r for r in rows if any(map(str.isalpha, r[1] or ""))],
        ),
        ("near_duplicates", lambda rows: {r for r in rows if r[0] not in (None, 6)}),
        ("decontamination", lambda rows: [r for r in rows if r[0] not in (None, 5, 6)]),
        ("secret_scan", lambda rows: rows),
    ],
)
def test_stage_handles_edge_case_rows_without_language_labels(
    spark, tmp_path, stage, survivors
):
    rows = corpus.make_edge_case_rows()
    data_dir = _folder(
        tmp_path, corpus.make_dataframe(spark, rows), ["tied text", None]
    )
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[stage](spark, documents_df, data_dir)
    assert result.dtypes == documents_df.dtypes
    result = result.collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(survivors(rows))
    assert {row[name] for row in result for name in corpus.CONFLICTING_COLUMNS} == {
        "clash"
    }
