"""Order-preserving packing of documents into training sequences.

The corpus is treated as a single stream of token ids in ``doc_id`` order. Dynamic programming picks
the cut points that minimize total padding plus the penalties for splitting documents.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexmast import settings
from lexmast.llm.arrays import expand_ranges, from_binary, to_binary
from lexmast.llm.texts import rebatch_by_bytes
from lexmast.llm.token_stream import SHARD_BYTES, tokenize_into_shards
from lexmast.llm.tokens import Tokenizer

# A sequence id has the shard number in its high bits and a per-shard counter in this many low bits.
_SEQUENCE_BITS = 32


class PackingCosts(NamedTuple):
    """The sequence length and the penalty for each type of cut, measured in padding tokens.

    A cut between documents has no penalty. A sentence can be split only if it is longer than a
    sequence or than ``inside_sentence``; moving a shorter one to the next sequence costs less in
    padding than the penalty would.
    """

    sequence_tokens: int = 4096
    between_sentences: int = 48
    inside_sentence: int = 192


class _PackedChunk(NamedTuple):
    """A chunk of consecutive whole documents, with its document and sequence offsets."""

    doc_ids: pa.Array
    ids: np.ndarray
    documents: np.ndarray
    sequences: np.ndarray
    first_sequence_id: int


class SequencePacker:
    """Packs documents into sequences without truncation, appending ``end_id`` to each document.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as
    needed. Rows are not deduplicated, and a null ``doc_id`` sorts first. Ties between equal-cost
    cuts go to the later cut. Empty input produces no sequences. ``sequence_id`` increases in corpus
    order but is not consecutive.

    Args:
        stretch_tokens: Approximate chunk size in tokens. Cuts are optimal within each chunk of
            whole documents, which bounds task memory. Each chunk and shard starts a new sequence.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        end_id: int,
        costs: PackingCosts = PackingCosts(),
        stretch_tokens: int = 2**22,
        shard_bytes: int = SHARD_BYTES,
    ):
        settings.require_positive(
            sequence_tokens=costs.sequence_tokens,
            stretch_tokens=stretch_tokens,
            shard_bytes=shard_bytes,
        )
        if min(costs) < 0:
            raise ValueError(f"penalties must not be negative: {costs}")
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._costs = costs
        self._stretch_tokens = stretch_tokens
        self._shard_bytes = shard_bytes

    def pieces(self, documents: DataFrame) -> DataFrame:
        """Return one row for each span of a document within a sequence.

        ``start`` is the span's position in the document and ``offset`` is its position in the
        sequence. ``ids`` holds little-endian unsigned 32-bit integers.
        """
        schema = (
            "doc_id long, start long, length long, ids binary, "
            "doc_tokens long, sequence_id long, offset long"
        )
        return self._pack(documents, _build_document_spans, schema)

    def sequences(self, documents: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence: ``sequence_id``, ``n_tokens`` and fully padded ``ids``."""
        max_length = self._costs.sequence_tokens

        def build_padded_sequences(stretch):
            lengths = np.diff(stretch.sequences)
            padded_ids = np.full((len(lengths), max_length), pad_id, "<u4")
            padded_ids[np.arange(max_length) < lengths[:, None]] = stretch.ids
            return {
                "sequence_id": stretch.first_sequence_id + np.arange(len(lengths)),
                "n_tokens": lengths,
                "ids": to_binary(padded_ids, np.arange(len(lengths) + 1) * max_length),
            }

        return self._pack(
            documents,
            build_padded_sequences,
            "sequence_id long, n_tokens long, ids binary",
        )

    def _pack(
        self,
        documents: DataFrame,
        build_columns: Callable[[_PackedChunk], dict],
        schema: str,
    ) -> DataFrame:
        costs, dtype = self._costs, self._tokenizer.dtype
        is_sentence_end = self._tokenizer.sentence_ends()
        chunk_bytes = self._stretch_tokens * dtype.itemsize

        def pack_partition(batches):
            n_sequences = 0
            for rows in rebatch_by_bytes(batches, "ids", chunk_bytes):
                ids, offsets = from_binary(rows["ids"], dtype)
                positions, penalties = find_candidate_cuts(
                    is_sentence_end[ids], offsets[1:], costs
                )
                cuts = find_optimal_cuts(
                    positions.tolist(), penalties.tolist(), costs.sequence_tokens
                )
                first_sequence_id = (
                    rows["shard"][0].as_py() << _SEQUENCE_BITS
                ) + n_sequences
                doc_ids = rows["doc_id"].combine_chunks()
                chunk = _PackedChunk(
                    doc_ids, ids, offsets, np.array([0, *cuts]), first_sequence_id
                )
                yield pa.record_batch(build_columns(chunk))
                n_sequences += len(cuts)

        tokenized = tokenize_into_shards(
            documents, self._tokenizer, self._end_id, self._shard_bytes
        )
        return tokenized.mapInArrow(pack_partition, schema)


def find_candidate_cuts(
    is_sentence_end: np.ndarray, document_ends: np.ndarray, costs: PackingCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted token offsets at which a sequence may end, and the penalty for each."""
    forbidden = -1
    penalties = np.full(len(is_sentence_end) + 1, forbidden, np.int32)
    penalties[1:][is_sentence_end] = costs.between_sentences
    # Keep the end-of-document token with the document's last sentence.
    penalties[document_ends - 1] = forbidden
    penalties[document_ends] = 0
    offsets = np.append(0, np.flatnonzero(penalties != forbidden))
    lengths = np.diff(offsets)
    is_long = lengths > min(costs.inside_sentence, costs.sequence_tokens)
    penalties[expand_ranges(offsets[:-1][is_long] + 1, lengths[is_long] - 1)] = (
        costs.inside_sentence
    )
    positions = np.flatnonzero(penalties != forbidden)
    return positions, penalties[positions]


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the minimum-cost cuts from 0 to the last position, at most ``max_length`` apart.

    The padding up to a position is ``max_length`` times the sequence count, minus the token count,
    and only the first term depends on the cuts. A position's best predecessor is therefore the
    cheapest one within ``max_length``, which a monotonic queue finds in amortized constant time.
    """
    predecessors, queue = {}, deque([(0, 0)])
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - max_length:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += max_length + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    cuts = [positions[-1]]
    while previous_cut := predecessors[cuts[-1]]:
        cuts.append(previous_cut)
    return cuts[::-1]


def _build_document_spans(stretch: _PackedChunk) -> dict:
    offsets = np.union1d(stretch.documents, stretch.sequences)
    starts = offsets[:-1]
    doc_idx = np.searchsorted(stretch.documents, starts, side="right") - 1
    sequence_idx = np.searchsorted(stretch.sequences, starts, side="right") - 1
    return {
        "doc_id": stretch.doc_ids.take(doc_idx),
        "start": starts - stretch.documents[doc_idx],
        "length": np.diff(offsets),
        "ids": to_binary(stretch.ids.astype("<u4"), offsets),
        "doc_tokens": np.diff(stretch.documents)[doc_idx],
        "sequence_id": stretch.first_sequence_id + sequence_idx,
        "offset": starts - stretch.sequences[sequence_idx],
    }
