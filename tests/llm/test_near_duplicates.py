"""Test near-duplicate detection for texts and vectors against a brute-force pairwise baseline."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexmast.llm import embedding_duplicates, near_duplicates, queries
from lexmast.llm.components import UnionFind, connected_components
from lexmast.llm.minhash import MultiIndex, compute_signatures
from tests.llm import corpus


def _connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while changed := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in changed:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def _expected_text_groups(rows):
    shingles, inverted_index = {}, defaultdict(list)
    for i, text in dict(rows).items():
        words = (text or "").encode().lower().split()
        shingles[i] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[i]:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 4 * n >= 3 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    labels = _connected_components(shingles, edges)
    return sorted(
        (i, len(shingles[i]), labels[i], labels[i] == i)
        for i in shingles
        if i is not None
    )


def _apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def _find_text_duplicates(spark, rows, **kwargs):
    return sorted(
        near_duplicates.find(corpus.make_dataframe(spark, rows), **kwargs)
        .drop("n_rows")
        .collect()
    )


@given(st.integers(1, 5), st.integers(3, 5), st.integers(0, 2), st.randoms())
def test_signatures_within_radius_always_share_a_key(n_chunks, symbols, errors, rng):
    index = MultiIndex(n_chunks, symbols, errors)
    pair = np.zeros((2, index.n_symbols), "<u2")
    pair[1, rng.sample(range(index.n_symbols), index.radius)] = 1
    left_keys, right_keys = index.keys(pair)
    assert (
        np.flatnonzero(left_keys == right_keys)[0]
        == index.first_probes(pair[:1] == pair[1:])[0]
    )


@pytest.mark.parametrize("union", [8, 400])
def test_signature_distances_follow_binomial_distribution(union):
    hashes = np.random.default_rng(0).integers(0, 2**64, (5_000, union), np.uint64)
    set_size = union * 7 // 8
    offsets = np.arange(len(hashes) + 1) * set_size
    a, b = (
        compute_signatures(subset.ravel(), offsets, 80)
        for subset in (hashes[:, :set_size], hashes[:, -set_size:])
    )
    distances = (a != b).sum(axis=1)
    assert distances.mean() == pytest.approx(20, abs=0.3)
    assert distances.var() == pytest.approx(15, rel=0.1)
    assert (
        MultiIndex.for_similarity(0.75, near_duplicates.MISS_RATE).radius
        >= distances.max()
    )


def test_connected_components_on_path_and_star_graphs(spark, set_limits):
    set_limits(broadcast_rows=500_000, task_rows=10)
    path = random.Random(0).sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *[(500, n) for n in range(400, 450)], (900, 900)]
    labels = _connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "first long, second long")
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_groups_edge_case_texts_transitive_matches_and_threshold_pairs(spark):
    words = corpus.generate_text(1, 900).split()
    rows = corpus.make_edge_case_rows() + [
        (50, "X"),
        (51, "TIED\ttext,  twice.\n"),
        (52, _apply_random_edits(corpus.generate_text(0, 30_000), 1, 99)),
    ]
    rows += [(200 - n, " ".join(words[10 * n : 10 * n + 100])) for n in range(30)]
    for n in range(40):
        doc_words = corpus.generate_text(100 + n, 104).split()
        rows += [
            (300 + n, " ".join(doc_words)),
            (400 + n, " ".join(doc_words[: 78 + n % 2])),
        ]
    expected = _expected_text_groups(rows)
    assert sum(not is_kept for i, *_, is_kept in expected if 400 <= i < 440) == 20
    assert _find_text_duplicates(spark, rows) == expected


@pytest.mark.parametrize("limits", [(500_000, 500_000), (20, 50)])
def test_finds_all_duplicates_in_skewed_buckets(spark, set_limits, limits):
    set_limits(*limits)
    base_text = corpus.generate_text(2, 150)
    boilerplate = corpus.generate_text(3, 40)
    rows = [(n, _apply_random_edits(base_text, n, 1 + n % 5)) for n in range(300)]
    rows += [
        (1000 + n, f"{boilerplate} {corpus.generate_text(10 + n, 3 + n % 15)}")
        for n in range(120)
    ]
    rows += [(2000 + n, rows[7][1]) for n in range(200)]
    assert _find_text_duplicates(spark, rows, block_places=16) == _expected_text_groups(
        rows
    )


def test_drop_keeps_one_row_per_group_and_preserves_schema(spark):
    documents_df = corpus.make_dataframe(spark, corpus.make_edge_case_rows())
    deduplicated_df = near_duplicates.drop(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [
        i
        for i, *_, is_kept in _expected_text_groups(corpus.make_edge_case_rows())
        if is_kept
    ]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == expected


def test_empty_input_returns_no_groups(spark):
    assert _find_text_duplicates(spark, []) == _find_vector_duplicates(spark, []) == []


def test_text_groups_match_baseline_on_sample_data(spark, larger_sample_dir):
    expected = _expected_text_groups(
        corpus.read_table_rows(larger_sample_dir, "documents", "doc_id", "text")
    )
    assert (
        sorted(queries.near_duplicate_groups(spark, larger_sample_dir).collect())
        == expected
    )


def _expected_vector_groups(rows):
    vectors, ids_by_dim, edges = (
        {i: v for i, v in rows if i is not None},
        defaultdict(list),
        [],
    )
    for i, v in vectors.items():
        if v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            ids_by_dim[len(v)].append(i)
    for ids in ids_by_dim.values():
        normalized = np.array(
            [np.divide(vectors[i], math.hypot(*vectors[i])) for i in ids]
        )
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1))
        ]
    labels = _connected_components(vectors, edges)
    degrees = Counter(i for edge in edges for i in edge)
    return sorted((i, degrees[i], labels[i], labels[i] == i) for i in vectors)


def _make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "vec_id AS original", "'clash' AS copies"
    )


def _find_vector_duplicates(spark, rows, **kwargs):
    return sorted(
        embedding_duplicates.find(_make_vectors_df(spark, rows), **kwargs).collect()
    )


@pytest.mark.parametrize("block_vectors", [150, 8_192])
def test_groups_clustered_scattered_and_edge_case_vectors(spark, block_vectors):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(1_000, 6)) * [3, 3, 2, 2, 1, 1]
    clustered = rng.normal(1, 0.2, (500, 6))
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [2.0],
        [1.0] * 600,
    ]
    edge_cases += [[1e200] * 6, [1e-200] * 6, [0.0, 1.0], [-0.0, 1.0], [0.0, 1.0, 0.0]]
    rows = list(
        enumerate(
            scattered.tolist()
            + clustered.tolist()
            + edge_cases * 2
            + clustered[:1].tolist() * 40
        )
    )
    rows += [rows[3], (None, [1.0] * 6)]
    assert _find_vector_duplicates(
        spark, rows, block_vectors=block_vectors
    ) == _expected_vector_groups(rows)


@pytest.mark.parametrize("width", [48, 600])
def test_prefilter_has_no_false_negatives_at_threshold(spark, width):
    rng, rows = np.random.default_rng(1), []
    for n in range(30):
        base, orthogonal = np.linalg.qr(rng.normal(size=(width, 2))).Q.T
        cosine = 0.95 + (1e-10 if n % 2 else -1e-10)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * n, base.tolist()), (2 * n + 1, rotated.tolist())]
    actual = _find_vector_duplicates(spark, rows, block_vectors=8)
    assert (
        actual == _expected_vector_groups(rows)
        and sum(row.n_links for row in actual) == 30
    )


def test_reduced_vectors_give_upper_bound_on_cosine_similarity():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 12)) * rng.random((300, 12)) ** 8
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    reduced = embedding_duplicates.Grid(np.eye(10)[:, :4], 0.95).abridge(
        pa.array(list(vectors))
    )
    assert np.all(reduced @ reduced.T >= normalized @ normalized.T - 1e-6)


def test_block_size_is_maximized_within_core_and_memory_limits():
    size = embedding_duplicates.block_size
    assert (
        size(60_000, 64, n_cores=6) == 20_000 and size(60_000, 64, n_cores=7) == 15_000
    )
    assert size(10**9, 64, 4_000) == 65_536 and size(10**9, 4_096, 4_000) == 1_024
    assert size(0, 1, 8) == size(5_000, 64, 4_000) == 4_096


def test_union_find_merges_edges_across_batches():
    rng = np.random.default_rng(3)
    union_find = UnionFind(300)
    edges = []
    for _ in range(120):
        left_nodes, right_nodes = rng.integers(0, 100, (2, 6)) + 100 * rng.integers(
            0, 3
        )
        adjacency = rng.random((6, 6)) < 0.1
        union_find.link(left_nodes, right_nodes, adjacency)
        edges += [
            (left_nodes[row], right_nodes[column])
            for row, column in np.argwhere(adjacency)
        ]
    labels = _connected_components(range(300), edges)
    assert len(edges) > 300 and union_find.lowest().tolist() == [
        labels[n] for n in range(300)
    ]


def test_prunes_distant_block_pairs(spark):
    angles = np.linspace(0, 2 * np.pi, 2_000)
    circle_df = _make_vectors_df(
        spark, enumerate(np.column_stack([np.cos(angles), np.sin(angles)]).tolist())
    )
    grid = embedding_duplicates.Grid(np.eye(2), 0.995)
    block_pairs_df = embedding_duplicates.find_candidate_block_pairs(
        embedding_duplicates.assign_grid_order(circle_df, grid, 20), grid
    )
    assert 100 <= block_pairs_df.count() < 0.15 * (100 * 101 / 2)


def test_vector_groups_match_baseline_on_sample_data(spark, sample_dir):
    expected = _expected_vector_groups(
        corpus.read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    )
    assert (
        sorted(queries.embedding_duplicate_groups(spark, sample_dir).collect())
        == expected
    )
