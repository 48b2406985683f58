"""Shingle sets, 16-bit MinHash signatures, and multi-index hashing keys for those signatures."""

import math
from functools import reduce
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lexmast.llm.arrays import (
    lengths_to_offsets,
    chain,
    expand_ranges,
    batch_slices,
    mix64,
)
from lexmast.llm.texts import WHITESPACE_SPLIT_TABLE, hash_strings, split_words

SIGNATURE_DTYPE = np.dtype("<u2")
SHINGLE_DTYPE = np.dtype("<u8")

# Shingles per batch, sized to stay in the CPU cache while all permutations are applied.
_CACHED_SHINGLES = 32_768


def compute_shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``n_words``-grams as sorted 64-bit hashes, and their offsets.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``n_words`` words has one shingle containing them all; a null or blank text has none.
    """
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    counts = np.diff(words.bounds)
    padding = n_words - 1
    # Zero-pad each text so that a short one still produces a full shingle.
    hashes = hash_strings(words.vocabulary)[words.entries]
    padded = np.insert(hashes, np.repeat(words.bounds[1:], padding), 0)
    shingles = reduce(
        chain,
        (padded[shift : len(padded) - padding + shift] for shift in range(n_words)),
    )
    sizes = np.maximum(counts - padding, counts > 0)
    shingles = shingles[expand_ranges(lengths_to_offsets(counts + padding)[:-1], sizes)]

    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Return one row per set with a 16-bit MinHash per permutation, or zeros for an empty set."""
    multipliers = (
        mix64(np.arange(1, n_symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.zeros((len(offsets) - 1, n_symbols), np.uint64)
    non_empty = np.flatnonzero(np.diff(offsets))
    for batch in batch_slices(np.diff(offsets)[non_empty], _CACHED_SHINGLES):
        set_idx = non_empty[batch]
        hashes = (
            shingles[offsets[set_idx[0]] : offsets[set_idx[-1] + 1]].astype(np.uint32)
            | 1
        )
        starts = offsets[set_idx] - offsets[set_idx[0]]
        min_hashes[set_idx] = np.transpose(
            [np.minimum.reduceat(hashes * m, starts) for m in multipliers]
        )
    return mix64(min_hashes).astype(SIGNATURE_DTYPE)


class MultiIndex(NamedTuple):
    """Multi-index hashing in which signatures within Hamming distance ``radius`` share a key.

    A signature is split into ``n_chunks`` chunks. By the pigeonhole principle, two signatures
    within the radius have a chunk with at most ``chunk_errors`` mismatches. Each choice of mismatch
    positions in a chunk is a probe, and its key is a hash of the chunk's remaining symbols.
    """

    n_chunks: int = 20
    chunk_symbols: int = 4
    chunk_errors: int = 1

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float, **chunk_params: int
    ) -> "MultiIndex":
        """Return the smallest index with at most ``miss_rate`` at the given ``similarity``."""
        for n_chunks in range(1, 129):
            if (index := cls(n_chunks, **chunk_params)).miss_rate(
                similarity
            ) <= miss_rate:
                return index
        raise ValueError(
            f"a similarity of {similarity} needs more errors or fewer symbols a chunk"
        )

    @property
    def n_symbols(self) -> int:
        """The length of a signature."""
        return self.n_chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which a shared key is guaranteed."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity exceeds the radius."""
        n = self.n_symbols
        return sum(
            math.comb(n, errors)
            * (1 - similarity) ** errors
            * similarity ** (n - errors)
            for errors in range(self.radius + 1, n + 1)
        )

    def probes(self) -> np.ndarray:
        """Return the signature positions that must match for each probe."""
        key_positions = combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
        )
        chunk_starts = np.arange(self.n_chunks) * self.chunk_symbols
        return np.concatenate(
            chunk_starts[:, None, None] + np.array(list(key_positions))
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row per signature, with a signed 64-bit key for each probe."""
        probes = self.probes()
        salts = mix64(np.arange(1, len(probes) + 1, dtype=np.uint64))
        return reduce(
            chain, (signatures[:, positions] for positions in probes.T), salts
        ).view(np.int64)

    def first_probes(self, match_mask: np.ndarray) -> np.ndarray:
        """Return each pair's first shared probe, or -1 if the pair is outside the radius.

        ``match_mask`` has one row per pair and is true where the two signatures are equal.
        """
        first_probe = np.full(len(match_mask), -1)
        in_radius = np.flatnonzero(
            np.count_nonzero(match_mask, axis=1) >= self.n_symbols - self.radius
        )
        if len(in_radius):
            first_probe[in_radius] = (
                match_mask[in_radius][:, self.probes().T].all(axis=1).argmax(axis=1)
            )
        return first_probe
