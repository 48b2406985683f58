"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each task splits its texts into segments of bounded size and
writes one row per segment and term, holding the term's positions. Building therefore needs no
shuffle, and frequent terms are spread across all segments, avoiding skew. A search reads the rows
for the query terms and intersects each phrase's posting lists within a segment, rarest term first.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, pmod, xxhash64

from lexmast import settings
from lexmast.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    from_binary,
    offsets_to_segment_ids,
    batch_slices,
    to_binary,
)
from lexmast.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    rebatch_by_bytes,
    split_words,
    estimate_row_bytes,
)
from lexmast.operators.joins import lookup_join
from lexmast.scratch import checkpoint_to_parquet

SEGMENT_BYTES = 3 * 2**20

# Phrases are searched in batches of about this much text, which bounds the broadcast size.
BATCH_BYTES = 4 * 2**20

# A row is either a term with its positions, or a document with its start position and length.
_SCHEMA = "segment long, term string, positions binary, doc_id long, origin long, n_words long"
_POSITION_DTYPE = np.dtype("<u4")

# Within a segment, a posting is encoded as term_id * _TERM_STRIDE + position.
_TERM_STRIDE = 2**36

_CANDIDATES_PER_BATCH = 500_000


class PhraseIndex:
    """Reads and searches an index that ``build`` wrote to ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = spark.read.schema(_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index every word of every row into a new directory. A null text is treated as empty."""
        settings.require_positive(segment_bytes=segment_bytes)

        def index_partition(batches):
            first_segment_id = TaskContext.get().partitionId() << 32
            for segment_id, rows in enumerate(
                rebatch_by_bytes(batches, limit=segment_bytes), first_segment_id
            ):
                yield from _build_inverted_index(rows, segment_id).to_batches()

        texts = documents.select(col("doc_id").cast("long"), "text")
        texts.mapInArrow(index_partition, _SCHEMA).write.parquet(path)
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return each indexed row's ``doc_id`` and ``n_words``, keyed by ``(segment, origin)``."""
        return self._rows.filter(isnull("term")).select(
            "segment", "origin", "doc_id", "n_words"
        )

    def search(
        self,
        items: DataFrame,
        window_words: int | None = None,
        slop: int = 0,
        batch_bytes: int = BATCH_BYTES,
    ) -> DataFrame:
        """Return the document spans that match each item's ``text``, with the ``item_id``.

        ``start`` and ``end`` are word offsets in the document, end exclusive. Overlapping or
        adjacent matches of the same item are merged. An item without words matches nothing.

        Args:
            window_words: Search for every sliding window of this many words in an item, or for the
                whole item if it is shorter. By default, each item is a single phrase.
            slop: Maximum total number of extra words between a phrase's words. With 0, matches are
                exact; otherwise they are the minimal spans that contain the words in order.
        """
        settings.require_positive(window_words=window_words, batch_bytes=batch_bytes)
        if slop < 0:
            raise ValueError(f"slop must not be negative, not {slop}")
        items = items.select("item_id", "text").distinct()
        n_batches = math.ceil(
            (items.agg(F.sum(estimate_row_bytes())).first()[0] or 1) / batch_bytes
        )
        batch_key = pmod(xxhash64("item_id", "text"), n_batches)
        batch_results = (
            self._search_batch(items.filter(batch_key == batch_id), window_words, slop)
            for batch_id in range(n_batches)
        )
        return reduce(DataFrame.unionByName, batch_results)

    def _search_batch(
        self, items: DataFrame, window_words: int | None, slop: int
    ) -> DataFrame:
        id_type = dict(items.dtypes)["item_id"]
        items = items.toArrow()
        words = split_words(items["text"], PUNCTUATION_SPLIT_TABLE)
        terms = words.vocabulary.view(pa.string())
        item_ids = items["item_id"]
        phrases = _Phrases.cut(words.entries, words.bounds, window_words)

        def search_segment(rows: pa.Table) -> pa.Table:
            return _search_segment(rows, terms, phrases, item_ids, slop)

        # The empty string is a sentinel join key that selects the document rows.
        lookup_terms = pa.table({"term": pa.concat_arrays([terms, pa.array([""])])})
        rows = lookup_join(self._rows.fillna({"term": ""}), lookup_terms, ["term"])
        schema = f"segment long, origin long, doc_id long, item_id {id_type}, start long, end long"
        return checkpoint_to_parquet(
            rows.groupBy("segment").applyInArrow(search_segment, schema), "matches"
        )


def _build_inverted_index(rows: pa.Table, segment_id: int) -> pa.Table:
    vocabulary, term_ids, offsets = split_words(rows["text"], PUNCTUATION_SPLIT_TABLE)
    # Leave a one-position gap after each document, so even empty ones have a unique ``origin``.
    n_words = np.diff(offsets)
    doc_starts = lengths_to_offsets(n_words + 1)[:-1]
    postings = np.sort(
        term_ids.astype(np.int64) * _TERM_STRIDE + expand_ranges(doc_starts, n_words)
    )
    positions = to_binary(
        postings.astype(_POSITION_DTYPE), lengths_to_offsets(np.bincount(term_ids))
    )
    terms = pa.table({"term": vocabulary.view(pa.string()), "positions": positions})
    documents = pa.table(
        {"doc_id": rows["doc_id"], "origin": doc_starts, "n_words": n_words}
    )
    index_rows = pa.concat_tables([terms, documents], promote_options="default")
    return index_rows.add_column(0, "segment", pa.repeat(segment_id, len(index_rows)))


class _Phrases(NamedTuple):
    """The concatenated term ids of all items, and each phrase's item index, start and length."""

    terms: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def cut(
        cls, term_ids: np.ndarray, offsets: np.ndarray, window_words: int | None
    ) -> "_Phrases":
        item_lengths = np.diff(offsets)
        phrase_lengths = np.minimum(item_lengths, window_words or item_lengths)
        phrase_counts = (item_lengths - phrase_lengths + 1) * (item_lengths > 0)
        item_idx = offsets_to_segment_ids(lengths_to_offsets(phrase_counts))
        return cls(
            term_ids.astype(np.int64),
            item_idx,
            expand_ranges(offsets[:-1], phrase_counts),
            phrase_lengths[item_idx],
        )

    def by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of equal-length phrases as (phrase ids, one row of term ids per phrase)."""
        for length in np.unique(self.lengths):
            phrase_ids = np.flatnonzero(self.lengths == length)
            for batch in batch_slices(self.lengths[phrase_ids], _CANDIDATES_PER_BATCH):
                yield phrase_ids[batch], self.terms[
                    self.starts[phrase_ids[batch], None] + np.arange(length)
                ]


class _Postings:
    """A segment's posting lists, stored as one sorted array for vectorized binary search."""

    def __init__(self, rows: pa.Table, terms: pa.Array):
        term_ids = pc.index_in(rows["term"], terms).to_numpy().astype(np.int64)
        order = np.argsort(term_ids)
        positions, offsets = from_binary(rows["positions"].take(order), _POSITION_DTYPE)
        postings = (
            np.repeat(term_ids[order] * _TERM_STRIDE, np.diff(offsets)) + positions
        )
        self._all = np.concatenate(
            [[-_TERM_STRIDE], postings, [len(terms) * _TERM_STRIDE]]
        )
        self._starts = np.searchsorted(
            self._all, np.arange(len(terms) + 1) * _TERM_STRIDE
        )
        self._counts = np.diff(self._starts)

    def matches(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of matches as arrays with three rows: index in ``phrases``, start, end."""
        frequency_order = np.argsort(self._counts[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for batch in batch_slices(self._counts[rarest_terms], _CANDIDATES_PER_BATCH):
            counts = self._counts[rarest_terms[batch]]
            phrase_idx = np.repeat(np.arange(batch.start, batch.stop), counts)
            anchor = (
                self._all[expand_ranges(self._starts[rarest_terms[batch]], counts)]
                % _TERM_STRIDE
            )
            for offsets in frequency_order.T[1:]:
                expected_pos = (
                    anchor + offsets[phrase_idx] - frequency_order[phrase_idx, 0]
                )
                within_slop = (
                    self._next(
                        phrases[phrase_idx, offsets[phrase_idx]], expected_pos - slop
                    )
                    <= expected_pos + slop
                )
                phrase_idx = phrase_idx[within_slop]
                anchor = anchor[within_slop]
            start = anchor - frequency_order[phrase_idx, 0]
            exact_matches = np.array([phrase_idx, start, start + phrases.shape[1]])
            yield (
                self._tighten(
                    phrases, phrase_idx, frequency_order[phrase_idx, 0], anchor, slop
                )
                if slop
                else exact_matches
            )

    def _tighten(self, phrases, phrase_idx, anchor_offset, anchor, slop) -> np.ndarray:
        """Extend each anchor to the nearest in-order terms, and return only the minimal spans."""
        first = anchor
        last = anchor
        length = phrases.shape[1]
        for offset in range(length):
            reverse_offset = length - 1 - offset
            last = np.where(
                offset > anchor_offset,
                self._next(phrases[phrase_idx, offset], last + 1),
                last,
            )
            previous_pos = self._previous(
                phrases[phrase_idx, reverse_offset], first - 1
            )
            first = np.where(reverse_offset < anchor_offset, previous_pos, first)
            within_slop = last - first < length + slop
            phrase_idx = phrase_idx[within_slop]
            anchor_offset = anchor_offset[within_slop]
            first = first[within_slop]
            last = last[within_slop]
        # Starts and ends are both monotonic, so spans can be nested only if they share an endpoint.
        spans = np.unique(np.array([phrase_idx, first, last + 1]), axis=1)
        same_phrase, same_start, same_end = spans[:, 1:] == spans[:, :-1]
        is_minimal = np.ones(spans.shape[1], bool)
        is_minimal[1:] &= ~(same_phrase & same_start)
        is_minimal[:-1] &= ~(same_phrase & same_end)
        return spans[:, is_minimal]

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one.

        If there is none, the result is far past the end of the segment.
        """
        base = term_ids * _TERM_STRIDE
        return self._all[np.searchsorted(self._all, base + positions)] - base

    def _previous(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        base = term_ids * _TERM_STRIDE
        return (
            self._all[np.searchsorted(self._all, base + positions, side="right") - 1]
            - base
        )


def _search_segment(
    rows: pa.Table,
    terms: pa.Array,
    phrases: _Phrases,
    item_ids: pa.ChunkedArray,
    slop: int,
) -> pa.Table:
    is_document = pc.field("term") == ""
    documents = rows.filter(is_document & (pc.field("n_words") > 0)).sort_by("origin")
    doc_starts = documents["origin"].to_numpy()
    postings = _Postings(rows.filter(~is_document), terms)
    spans = np.empty((4, 0), np.int64)
    for phrase_ids, batch in phrases.by_length():
        for phrase_idx, start, end in postings.matches(batch, slop):
            doc_idx = np.searchsorted(doc_starts, start, side="right") - 1
            within_document = doc_idx == np.searchsorted(doc_starts, end) - 1
            matches = np.array(
                [phrases.items[phrase_ids[phrase_idx]], doc_idx, start, end]
            )[:, within_document]
            spans = _merge_spans(np.hstack([spans, matches]))
    item_idx, doc_idx, start, end = spans
    return pa.table(
        {
            name: documents[name].take(doc_idx)
            for name in ("segment", "origin", "doc_id")
        }
        | {"item_id": item_ids.take(item_idx)}
        | {"start": start - doc_starts[doc_idx], "end": end - doc_starts[doc_idx]}
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per item. The rows are item, document, start and end."""
    item_idx, doc_idx, start, end = spans[:, np.lexsort((spans[2], spans[0]))]
    base = item_idx * _TERM_STRIDE
    is_group_start = np.ones(len(item_idx), bool)
    is_group_start[1:] = (base + start)[1:] > np.maximum.accumulate(base + end)[:-1]
    group_starts = np.flatnonzero(is_group_start)
    return np.array(
        [
            item_idx[group_starts],
            doc_idx[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )
