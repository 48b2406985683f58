"""Size-bounded text batching for NumPy processing, and word tokenization."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
)

from lexmast.llm.arrays import from_binary, batch_slices, to_binary

# Target bytes of text per batch. A task's working memory is roughly 50 times this size.
TEXT_BATCH_BYTES = 2 * 2**20

# Assumed per-row overhead, so that empty texts also count towards the batch size.
ROW_OVERHEAD_BYTES = 64


def estimate_row_bytes(text: Column | str = "text") -> Column:
    """Estimate a row's size in bytes, for balancing work across tasks."""
    return coalesce(octet_length(text), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def text_batch_slices(
    texts: pa.Array, limit: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes, without splitting any text."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES, limit
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = TEXT_BATCH_BYTES,
) -> Iterator[pa.Table]:
    """Rebatch rows into tables, each ending at the row where ``column`` reaches ``limit`` bytes.

    The output depends only on the rows and their order, not on the input batch boundaries.
    """
    pending, remaining_bytes = [], limit
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while (last := int(np.searchsorted(end_offsets, remaining_bytes))) < len(
            end_offsets
        ):
            yield pa.Table.from_batches([*pending, batch[start : last + 1]])
            pending = []
            start = last + 1
            remaining_bytes = end_offsets[last] + limit
        if start < len(end_offsets):
            pending.append(batch[start:])
        remaining_bytes -= end_offsets[-1] if len(end_offsets) else 0
    if pending:
        yield pa.Table.from_batches(pending)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    limit: int = TEXT_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in batches of about ``limit`` bytes.

    Invalid UTF-8 bytes are converted to replacement characters first.
    """

    @arrow_udf(result_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in text_batch_slices(texts, limit)
            ]
        )

    return apply_in_batches(make_valid_utf8(text))


def make_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITE_SPACE = b" \t\n\v\f\r"
WHITESPACE_SPLIT_TABLE = make_translation_table(WHITE_SPACE)
PUNCTUATION_SPLIT_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        vocabulary: The distinct words, as UTF-8 bytes.
        entries: Each word's index in the vocabulary.
        bounds: Each text's start offset in ``entries``, followed by the final end offset.
    """

    vocabulary: pa.Array
    entries: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> TokenizedTexts:
    """Split texts into words using a table from ``make_translation_table``; nulls yield no words."""
    data, offsets = from_binary(texts)
    return split_word_bytes(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets
    )


def split_word_bytes(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray | None = None
) -> TokenizedTexts:
    """Split concatenated text bytes on spaces and before each position in ``split_points``."""
    in_word = data != ord(" ")
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[
        offsets if split_points is None else np.append(offsets, split_points)
    ] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    words_and_gaps = to_binary(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    words = words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
