"""Test that sequence packing preserves all tokens in order and chooses minimum-cost cuts."""

import zlib
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lexmast.llm import queries
from lexmast.llm.packing import (
    PackingCosts,
    SequencePacker,
    find_optimal_cuts,
    find_candidate_cuts,
)
from tests.llm import corpus


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_minimum_cost(segments):
    lengths, penalties = zip(*segments)
    positions = list(accumulate(lengths))

    def compute_cost(cuts):
        paddings = [10 - (end - start) for start, end in pairwise([0, *cuts])]
        cut_penalties = [penalties[positions.index(cut)] for cut in cuts]
        return sum(paddings + cut_penalties) if min(paddings) >= 0 else float("inf")

    candidates = [
        [*inner_cuts, positions[-1]]
        for n in range(len(positions))
        for inner_cuts in combinations(positions[:-1], n)
    ]
    cuts = find_optimal_cuts(positions, penalties, 10)
    assert cuts in candidates and compute_cost(cuts) == min(
        map(compute_cost, candidates)
    )


def test_mid_sentence_cuts_are_allowed_only_in_long_sentences():
    is_sentence_end = np.array([char == "." for char in "a.b.$ccccc$"])
    positions, penalties = find_candidate_cuts(
        is_sentence_end, np.array([5, 11]), PackingCosts(4, 1, 9)
    )
    assert dict(zip(positions, penalties)) == {
        2: 1,
        5: 0,
        6: 9,
        7: 9,
        8: 9,
        9: 9,
        10: 9,
        11: 0,
    }


def test_sentence_ends_are_detected_from_token_ids(tokenizer):
    is_sentence_end = tokenizer.sentence_ends()[
        corpus.library_ids('one, two. "why?" stop!')
    ]
    assert np.flatnonzero(is_sentence_end).tolist() == [3, 6, 8]


def _assert_valid_packing(pieces, max_length):
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*[(piece.offset, piece.length) for piece in sequence])
        assert (*offsets, sum(lengths)) == tuple(accumulate(lengths, initial=0))
        assert min(lengths) > 0 and sum(lengths) <= max_length


def test_pieces_and_sequences_preserve_token_order_for_edge_case_rows(spark, tokenizer):
    rows = corpus.make_edge_case_rows() + [
        (1000 - n, corpus.generate_text(n, 3 * n)) for n in range(100)
    ]
    sorted_docs = sorted(
        (i is not None, i, corpus.library_ids(text) + [2]) for i, text in rows
    )
    expected = [
        (i, position, len(ids), token)
        for _, i, ids in sorted_docs
        for position, token in enumerate(ids)
    ]
    packer = SequencePacker(
        tokenizer, 2, PackingCosts(256, 8, 64), stretch_tokens=9_000, shard_bytes=50_000
    )

    pieces = packer.pieces(corpus.make_dataframe(spark, rows)).collect()
    assert pieces == sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    assert (
        pieces == packer.pieces(corpus.make_dataframe(spark, rows[::-1], 1)).collect()
    )
    _assert_valid_packing(pieces, 256)
    assert expected == [
        (piece.doc_id, position, piece.doc_tokens, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ]

    sequences = packer.sequences(corpus.make_dataframe(spark, rows), pad_id=7).collect()
    unpadded = b"".join(row.ids[: 4 * row.n_tokens] for row in sequences)
    assert unpadded == b"".join(piece.ids for piece in pieces)
    assert all(
        row.ids[4 * row.n_tokens :] == b"\7\0\0\0" * (256 - row.n_tokens)
        for row in sequences
    )


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert (
        SequencePacker(tokenizer, 2).pieces(corpus.make_dataframe(spark, [])).collect()
        == []
    )


def test_sample_data_is_packed_with_low_padding_overhead(spark, larger_sample_dir):
    rows = corpus.read_table_rows(larger_sample_dir, "documents", "doc_id", "text")
    tokens_by_doc = {
        i: np.array(corpus.library_ids(text) + [2], "<u4") for i, text in rows
    }
    pieces = queries.packed_pieces(spark, larger_sample_dir).collect()
    _assert_valid_packing(pieces, 4096)
    assert all(
        p.ids_crc32 == zlib.crc32(tokens_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(map(len, tokens_by_doc.values()))
    assert n_tokens > 0.985 * 4096 * len({piece.sequence_id for piece in pieces})
