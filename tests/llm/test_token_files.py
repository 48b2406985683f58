"""Test tokenization, range coding and token files using the reference library and round trips."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from lexmast.llm import queries, range_coder, token_files
from lexmast.llm.texts import rebatch_by_bytes
from lexmast.llm.tokens import Tokenizer
from tests.llm import corpus

_FRAGMENTS = [
    *"aZé×÷ßÀÿµΣİ中😀 \n\t ́.,!'\"<|>=-_1",
    "'s",
    "<|endoftext|>",
    "The",
    "ing" * 4,
]


@pytest.fixture(scope="module")
def own_tokenizer(spark):
    return Tokenizer(spark)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(_FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_reference_tokenizer(own_tokenizer, texts):
    ids, offsets = own_tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(corpus.library_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_unsplit_texts(spark):
    vocabulary_name = "byte_bpe_50k.json"
    ids, _ = Tokenizer(spark, corpus.vocabulary_path(vocabulary_name)).encode(
        pa.array(corpus.EDGE_CASE_TEXTS)
    )
    assert ids.tolist() == [
        i
        for text in corpus.EDGE_CASE_TEXTS
        for i in corpus.library_ids(text, vocabulary_name)
    ]


def test_rebatching_is_independent_of_input_batch_size():
    table = pa.table({"text": [corpus.generate_text(n, n % 40) for n in range(200)]})
    sizes = [
        [len(batch) for batch in rebatch_by_bytes(table.to_batches(n), limit=900)]
        for n in (1, 7, 200)
    ]
    assert (
        sizes[0] == sizes[1] == sizes[2] and sum(sizes[0]) == 200 and len(sizes[0]) > 20
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=60),
    st.integers(1, 40),
)
def test_range_coder_round_trip(ids, repeats):
    ids = np.array(ids * repeats, "<u4")
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


@pytest.mark.parametrize(("order", "bits"), [(1, 10), (2, 5)])
def test_ids_predictable_from_context_add_negligible_encoded_size(order, bits):
    rng = np.random.default_rng(order)
    context_ids = rng.integers(0, 2**bits, (150_000, order))
    ids = np.column_stack(
        [context_ids, rng.permutation(2**bits)[context_ids.sum(axis=1) % 2**bits]]
    )
    ids = (ids + np.arange(order + 1) * 2**bits).ravel()
    block = range_coder.encode(ids)
    assert np.array_equal(range_coder.decode(block), ids)
    assert 8 * len(block) < 1.1 * context_ids.size * np.log2((order + 1) * 2**bits)


def test_independent_ids_compress_close_to_entropy():
    ids = np.random.default_rng(0).geometric(0.05, 300_000)
    probabilities = np.bincount(ids)[ids] / len(ids)
    assert 8 * len(range_coder.encode(ids)) < 1.03 * -np.log2(probabilities).sum()


def test_decode_rejects_corrupted_and_truncated_blocks():
    block = range_coder.encode(np.arange(100))
    for offset in range(len(block)):
        # Deliberately corrupt the test block by flipping a bit or truncating it.
        flipped = block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
        for corrupted in (flipped, block[:offset]):
            with pytest.raises(range_coder.CorruptBlockError):
                range_coder.decode(corrupted)


def _expected_token_rows(rows):
    sorted_docs = sorted(
        (i is not None, i, corpus.library_ids(text) + [1]) for i, text in rows
    )
    starts = accumulate((len(ids) for *_, ids in sorted_docs), initial=0)
    return [
        (i, start, len(ids), np.array(ids, "<u4").tobytes())
        for (_, i, ids), start in zip(sorted_docs, starts)
    ]


def test_edge_case_rows_are_written_in_order_regardless_of_partitioning(
    spark, tokenizer, tmp_path
):
    rows = corpus.make_edge_case_rows() + [
        (1000 - n, corpus.generate_text(n, 5 * n)) for n in range(100)
    ]
    outputs = []
    for n_partitions in (1, 5):
        path = tmp_path / str(n_partitions)
        token_files.write(
            corpus.make_dataframe(spark, rows, n_partitions),
            str(path),
            tokenizer,
            1,
            9_000,
            50_000,
        )
        outputs.append(
            [pq.read_table(file).to_pylist() for file in sorted(path.glob("part-*"))]
        )
    assert outputs[0] == outputs[1] and len(outputs[0]) > 3
    written_doc_ids = [
        i for file in outputs[0] for block in file for i in block["doc_ids"]
    ]
    assert written_doc_ids == [row[0] for row in _expected_token_rows(rows)]
    assert token_files.read(spark, str(path)).orderBy(
        "start"
    ).collect() == _expected_token_rows(rows)


def test_reading_corrupted_file_raises_checksum_error(spark, tokenizer, tmp_path):
    token_files.write(
        corpus.make_dataframe(spark, [(1, "some text")]),
        f"{tmp_path}/good",
        tokenizer,
        1,
    )
    (block,) = pq.read_table(tmp_path / "good").to_pylist()
    # Deliberately corrupt the test block by appending a byte.
    corrupted_table = pa.Table.from_pylist(
        [block | {"code": block["code"] + b"?"}], token_files.BLOCK_SCHEMA
    )
    pq.write_table(corrupted_table, tmp_path / "bad")
    with pytest.raises(PythonException, match="checksum"):
        token_files.read(spark, f"{tmp_path}/bad").collect()


def test_empty_input_writes_no_blocks(spark, tokenizer, tmp_path):
    token_files.write(
        corpus.make_dataframe(spark, []), f"{tmp_path}/none", tokenizer, 1
    )
    assert token_files.read(spark, f"{tmp_path}/none").collect() == []


def test_digests_match_reference_on_sample_data(spark, sample_dir):
    expected = _expected_token_rows(
        corpus.read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    result_df = queries.token_file_digests(spark, sample_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert sorted(result_df.collect()) == [
        (*row, zlib.crc32(ids)) for *row, ids in expected
    ]
