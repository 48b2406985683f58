"""Tests for model persistence and the CLI. The insult and the credential are synthetic test data."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lexmast.llm import language, model_files, queries, secret_scan, toxicity
from lexmast.llm.cli import main
from tests.llm import corpus


def _write(path, **columns):
    pq.write_table(pa.table(columns), path)
    return path


def _read_column_by_key(path, key, column):
    table = pq.read_table(path).sort_by(key)
    return dict(zip(table[key].to_pylist(), table[column].to_pylist()))


def _run_commands(*commands):
    for command in commands:
        assert main(command.split()) == 0, command


def test_save_and_load_preserves_predictions(spark, sample_dir, tmp_path):
    documents, labels = (
        queries.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    models_by_method = {
        "identify": language.fit(documents, max_passages=500),
        "score": toxicity.fit(documents, labels),
        "findings": secret_scan.fit(
            secret_scan.bootstrap_examples(documents, n_generated=500)
        ),
    }
    for method, model in models_by_method.items():
        path = f"{tmp_path}/{method}.npz"
        model.save(spark, path)
        prediction_cols = [
            getattr(m, method)("text") for m in (model, type(model).load(spark, path))
        ]
        before, after = zip(*documents.select(prediction_cols).collect())
        assert before == after and len(set(map(str, before))) > 1


def test_rejects_existing_mismatched_and_corrupt_model_files(spark, tmp_path):
    path = f"{tmp_path}/model.npz"
    model_files.save(spark, path, "language-1", weights=np.arange(1_000))
    with pytest.raises(FileExistsError):
        model_files.save(spark, path, "language-1")
    with pytest.raises(ValueError, match="holds language-1"):
        toxicity.ToxicityModel.load(spark, path)
    # Deliberately truncate the file to simulate corruption.
    (tmp_path / "cut.npz").write_bytes((tmp_path / "model.npz").read_bytes()[:-40])
    with pytest.raises(ValueError, match="not an intact"):
        model_files.load(spark, f"{tmp_path}/cut.npz", "language-1")


def test_filter_commands_can_be_chained(spark, tmp_path):
    train_texts = [
        corpus.generate_text(n, 30) + " blorp blorp" * (n % 2) for n in range(200)
    ]
    train_path = _write(
        tmp_path / "labelled",
        doc_id=range(200),
        text=train_texts,
        lang=["aa"] * 200,
        toxic=[0, 1] * 100,
    )
    clean_text, benchmark_text, secret_text, toxic_text = (
        corpus.generate_text(n, 40) for n in range(300, 304)
    )
    texts = [
        clean_text,
        clean_text,
        benchmark_text,
        f"{secret_text} token=0123456789abcdef",
        f"{toxic_text} blorp blorp",
    ]
    _write(tmp_path / "0", doc_id=range(7), text=[*texts, "7", None])
    benchmark_path = _write(tmp_path / "benchmark", item_id=[1], text=[benchmark_text])
    filters = [
        f"filter-language --model {tmp_path}/language --languages aa",
        f"filter-toxicity --model {tmp_path}/toxicity --threshold 0.6",
        f"redact-secrets --model {tmp_path}/secrets",
        "deduplicate --shingle-words 5 --similarity 0.8",
        f"decontaminate --benchmark {benchmark_path} --window-words 8 --min-percent 50 --slop 1",
    ]
    _run_commands(
        f"fit-language --input {train_path} --output {tmp_path}/language --max-passages 100",
        f"fit-toxicity --input {train_path} --output {tmp_path}/toxicity --labels {train_path}",
        f"fit-secrets --input {train_path} --output {tmp_path}/secrets --min-recall 0.9",
        *(
            f"{f} --input {tmp_path}/{n} --output {tmp_path}/{n + 1}"
            for n, f in enumerate(filters)
        ),
    )
    assert _read_column_by_key(tmp_path / "5", "doc_id", "text") == {
        0: clean_text,
        3: f"{secret_text} token=[SECRET]",
    }
    assert pq.read_table(tmp_path / "5").column_names == ["doc_id", "text"]
    assert (
        main(f"{filters[0]} zz --input {tmp_path}/0 --output {tmp_path}/none".split())
        == 2
    )


def test_token_commands_match_reference_tokenizer(spark, tmp_path, capsys):
    texts = ["One two. Three", "four"]
    documents_path = _write(tmp_path / "documents", doc_id=[1, 2], text=texts)
    expected_ids = [corpus.library_ids(text) + [2] for text in texts]
    count_command = f"count-tokens --state {tmp_path}/totals --batch"
    with_metadata_path = _write(
        tmp_path / "described",
        doc_id=[1, 2],
        text=texts,
        lang=["aa"] * 2,
        source=["x"] * 2,
    )
    _run_commands(
        f"write-tokens --input {documents_path} --output {tmp_path}/store --end-id 2",
        f"read-tokens --input {tmp_path}/store --output {tmp_path}/ids",
        f"pack --input {documents_path} --output {tmp_path}/packed --end-id 2 --pad-id 9"
        " --sequence-tokens 8",
        f"{count_command} load --input {with_metadata_path} --vocabulary {corpus.vocabulary_path()}",
        f"{count_command} takedown --deletes {_write(tmp_path / 'deletes', doc_id=[1])}",
    )
    decoded, packed = (
        [
            np.frombuffer(x, "<u4").tolist()
            for x in _read_column_by_key(tmp_path / name, key, "ids").values()
        ]
        for name, key in (("ids", "doc_id"), ("packed", "sequence_id"))
    )
    assert decoded == expected_ids and packed == [
        [*expected_ids[0], *expected_ids[1], 9]
    ]
    totals = [line.split(",")[3:] for line in capsys.readouterr().out.split()]
    assert totals == [["2", "5", "18"], ["1", "1", "4"]]


def test_group_vectors_and_scan_licenses_commands(spark, tmp_path):
    vectors_path = _write(
        tmp_path / "vectors", vec_id=[1, 2, 3], embedding=[[1.0, 0], [2, 1], [0, 1]]
    )
    documents_path = _write(
        tmp_path / "documents", doc_id=[1, 2], text=["All rights reserved.", "none"]
    )
    _run_commands(
        f"group-vectors --input {vectors_path} --output {tmp_path}/groups --min-cosine 0.8",
        f"scan-licenses --input {documents_path} --output {tmp_path}/licenses --min-containment 1",
    )
    assert _read_column_by_key(tmp_path / "groups", "vec_id", "component_id") == {
        1: 1,
        2: 1,
        3: 3,
    }
    licenses_by_doc = _read_column_by_key(tmp_path / "licenses", "doc_id", "licenses")
    assert licenses_by_doc == {1: ["All-Rights-Reserved"], 2: []}


@pytest.mark.parametrize(
    ("run", "command"), [(main, ["deduplicate"]), (corpus_pipeline.main, [])]
)
def test_invalid_paths_fail_fast(spark, tmp_path, capsys, run, command):
    for name in ("input", "taken"):
        (tmp_path / name).mkdir()
    for source, target, expected_error in [
        ("missing", "output", "does not exist"),
        ("input", "taken", "exists already"),
        ("input", "input/output", "overlap"),
    ]:
        path_args = [
            "--input",
            f"{tmp_path}/{source}",
            "--output",
            f"{tmp_path}/{target}",
        ]
        assert (
            run([*command, *path_args]) == 2
            and expected_error in capsys.readouterr().err
        )
