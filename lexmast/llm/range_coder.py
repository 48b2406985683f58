"""Lossless compression of a block of token ids with an adaptive context-mixing range coder.

The probability of an id is a mixture of three predictions: its frequency so far (order 0), the id
that tends to follow the previous id (order 1), and the id that tends to follow the previous two
(order 2). Mixing weights are learned per confidence level of the two context predictions. The model
is reset for each block and the decoder replays the same updates, so no model is stored.

A block is split into lanes that advance in lockstep and share the model. Each lane has its own
coder state, so a step is a few vectorized operations across all lanes.

Block format, little-endian::

    4s   magic
    u32  CRC-32 of the rest of the block
    u32  CRC-32 of the ids as u32; u32 id count; u32 lane count; u32 alphabet size; u32 table bytes
    zlib tables, as u32: the delta-encoded sorted distinct ids, then the word count of each lane
    u32  encoded words of all lanes
"""

import math
import struct
import zlib

import numpy as np

_MAGIC = b"LXR1"
_PREAMBLE_FORMAT = "<4sI"
_HEADER_FORMAT = "<5I"

# Flushing a lane adds about three bytes of overhead.
_IDS_PER_LANE = 512

# A probability is a mixing weight times an order-0 frequency. The product must fit in one word.
_WORD_BITS = 32
_WEIGHT_BITS = 10
_MAX_FREQUENCY_BITS = _WORD_BITS - _WEIGHT_BITS

_ORDER2_SLOTS = 2**18
_CONFIDENCE_LEVELS = 16
_CONFIDENCE_PER_HIT = 4

# Steps between recomputing frequencies and weights. The interval is shorter early in a block.
_REFRESH_STEPS = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails its integrity checks."""


def encode(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids as a self-contained block. At most 2 ** 21 may be distinct."""
    alphabet, symbols = _dictionary_encode(ids)
    if len(alphabet) > 2 ** (_MAX_FREQUENCY_BITS - 1):
        raise ValueError(f"{len(alphabet)} distinct ids are too many for one block")
    n_lanes = math.ceil(len(ids) / _IDS_PER_LANE)
    words, lane_sizes = np.empty((2, 0), "<u4")
    if n_lanes:
        lanes = np.pad(symbols, (0, -len(ids) % n_lanes)).reshape(n_lanes, -1)
        words, lane_sizes = _encode_lanes(np.ascontiguousarray(lanes.T), len(alphabet))
    tables = zlib.compress(
        np.append(np.diff(alphabet, prepend=0), lane_sizes).astype("<u4")
    )
    sizes = len(ids), n_lanes, len(alphabet), len(tables)
    body = (
        struct.pack(_HEADER_FORMAT, zlib.crc32(ids.astype("<u4")), *sizes)
        + tables
        + words.tobytes()
    )
    return struct.pack(_PREAMBLE_FORMAT, _MAGIC, zlib.crc32(body)) + body


def decode(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if either checksum fails."""
    body = block[struct.calcsize(_PREAMBLE_FORMAT) :]
    if not body or not block.startswith(
        struct.pack(_PREAMBLE_FORMAT, _MAGIC, zlib.crc32(body))
    ):
        raise CorruptBlockError("a block of token ids does not match its checksum")
    checksum, n_ids, n_lanes, n_symbols, table_bytes = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    body = body[struct.calcsize(_HEADER_FORMAT) :]
    deltas, lane_sizes = np.split(
        np.frombuffer(zlib.decompress(body[:table_bytes]), "<u4"), [n_symbols]
    )
    ids = np.empty(0, "<u4")
    if n_lanes:
        words = np.frombuffer(body[table_bytes:], "<u4")
        symbols_by_step = _decode_lanes(
            words, lane_sizes, math.ceil(n_ids / n_lanes), n_symbols
        )
        ids = np.cumsum(deltas).astype("<u4").take(symbols_by_step.T.ravel()[:n_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded token ids do not match their checksum")
    return ids


def _dictionary_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids, and each input id's index into them."""
    if ids.max(initial=0) >= len(ids):
        return np.unique(ids.astype(np.int64), return_inverse=True)
    is_used = np.bincount(ids) > 0
    return np.flatnonzero(is_used), (np.cumsum(is_used, dtype=np.int32) - 1).take(ids)


class _ContextPredictor:
    """Predicts the next symbol for each context.

    Each miss lowers the prediction's confidence, and a miss at zero confidence replaces it.
    """

    def __init__(self, n_contexts: int):
        self._guesses = np.zeros(n_contexts, np.int32)
        self._trusts = np.zeros(n_contexts, np.int8)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        self.guess, self.trust = self._guesses.take(contexts), self._trusts.take(
            contexts
        )

    def learn(self, symbols: np.ndarray, hit: np.ndarray) -> None:
        confidence = (
            self.trust
            + hit.view(np.int8) * np.int8(_CONFIDENCE_PER_HIT + 1)
            - np.int8(1)
        )
        self._guesses[self._contexts] = self.guess + (symbols - self.guess) * (
            confidence < 0
        )
        self._trusts[self._contexts] = np.minimum(
            np.abs(confidence), _CONFIDENCE_LEVELS - 1
        )


class _MixtureModel:
    """Adaptive probability model for one block.

    Each step calls ``predict``, then ``find`` (only when decoding), then ``take``.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._share_bits = min(n_symbols.bit_length() + 4, _MAX_FREQUENCY_BITS)
        self.bits = self._share_bits + _WEIGHT_BITS
        self._order1 = _ContextPredictor(n_symbols)
        self._order2 = _ContextPredictor(_ORDER2_SLOTS)
        self._last = self._last_two = np.zeros(n_lanes, np.int64)
        self._symbol_counts = np.zeros(n_symbols, np.int64)
        # Outcome counts have a row per (order-1 confidence, order-2 confidence, predictions agree).
        # Columns count which predictions were correct: neither, order 1, order 2, both. Each
        # prediction's confidence serves as its prior count until outcomes are observed.
        confidence1, confidence2, _ = np.indices(
            (_CONFIDENCE_LEVELS, _CONFIDENCE_LEVELS, 2)
        ).reshape(3, -1)
        self._outcome_counts = np.pad(
            np.column_stack([confidence1, confidence2]), [(0, 0), (1, 1)]
        )
        self._recent, self._n_steps = [], 0
        self._refresh()

    def predict(self) -> None:
        """Look up each lane's predictions and the mixing weights for their confidence levels."""
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(self._last_two)
        confidence_idx = (
            order1.trust.astype(np.int16) * _CONFIDENCE_LEVELS + order2.trust
        )
        self._situation = confidence_idx * 2 + (order1.guess == order2.guess)
        self._weights = self._weight_table.take(self._situation, axis=1)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the targets."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._shares), dtype=np.int32), self._shares
            )
        (weight0, weight1, weight2), pred1, pred2 = (
            self._weights,
            self._order1.guess,
            self._order2.guess,
        )
        # Subtract the two predictions' extra probability mass to map targets to the order-0 scale.
        start1 = self._below.take(pred1) * weight0 + weight2 * (pred2 < pred1)
        start2 = self._below.take(pred2) * weight0 + weight1 * (pred1 <= pred2)
        mass_below1 = np.minimum(np.maximum(targets, start1) - start1, weight1)
        mass_below2 = np.minimum(np.maximum(targets, start2) - start2, weight2)
        return self._symbol_at.take((targets - mass_below1 - mass_below2) // weight0)

    def take(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start and size out of ``2 ** bits``; update the model."""
        (weight0, weight1, weight2), pred1, pred2 = (
            self._weights,
            self._order1.guess,
            self._order2.guess,
        )
        hit1 = pred1 == symbols
        hit2 = pred2 == symbols
        symbol_idx = symbols.astype(np.int64)
        mass_below = weight1 * (pred1 < symbols) + weight2 * (pred2 < symbols)
        starts = self._below.take(symbol_idx) * weight0 + mass_below
        sizes = (
            self._shares.take(symbol_idx) * weight0 + weight1 * hit1 + weight2 * hit2
        )

        self._order1.learn(symbols, hit1)
        self._order2.learn(symbols, hit2)
        self._last, self._last_two = symbol_idx, (self._last * 162_007 + symbol_idx) & (
            _ORDER2_SLOTS - 1
        )
        self._recent.append(
            (symbol_idx, self._situation * 4 + hit2 * np.int16(2) + hit1)
        )
        self._n_steps += 1
        if len(self._recent) >= min(_REFRESH_STEPS, self._n_steps / 2):
            self._refresh()
        return starts, sizes

    def _refresh(self) -> None:
        for counts, observations in zip(
            (self._symbol_counts, self._outcome_counts), zip(*self._recent)
        ):
            counts += np.bincount(
                np.concatenate(observations), minlength=counts.size
            ).reshape(counts.shape)
        self._recent, self._symbol_at = [], None
        self._shares = _quantize_frequencies(self._symbol_counts, self._share_bits)
        self._below = np.cumsum(self._shares, dtype=np.uint32) - self._shares
        misses, order1_hits, order2_hits, both_hits = self._outcome_counts.T
        self._weight_table = _quantize_frequencies(
            np.array([misses + 1, order1_hits, order2_hits + both_hits]), _WEIGHT_BITS
        )
        self._weight_table[1:] <<= self._share_bits


def _quantize_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale each column of counts to positive integers that sum to less than ``2 ** bits``."""
    smoothed = 8 * counts + 1
    return (
        1 + smoothed * (2**bits - 1 - len(counts)) // smoothed.sum(axis=0)
    ).astype(np.uint32)


def _encode_lanes(
    symbols_by_step: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode all lanes, and return their concatenated words and the word count of each lane."""
    n_steps, n_lanes = symbols_by_step.shape
    model = _MixtureModel(n_symbols, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    # Buffer words in 64 bits so that carry propagation can be deferred until the end.
    words = np.zeros(n_lanes * (n_steps + 1), np.uint64)
    lane_starts = np.arange(n_lanes) * (n_steps + 1)
    cursor = lane_starts.copy()

    def add_to_low(amount):
        np.add(low, amount, out=low)
        words[cursor[np.flatnonzero(low < amount)] - 1] += 1

    for symbols in symbols_by_step:
        model.predict()
        starts, sizes = model.take(symbols)
        scale = width >> model.bits
        add_to_low(scale * starts)
        width = scale * sizes
        renorm_lanes = np.flatnonzero(width < 2**_WORD_BITS)
        write_pos = cursor[renorm_lanes]
        renorm_low = low[renorm_lanes]
        words[write_pos], cursor[renorm_lanes] = renorm_low >> _WORD_BITS, write_pos + 1
        low[renorm_lanes] = renorm_low << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS

    # Flush: one more word identifies a point in the final interval, as the decoder pads with zeros.
    add_to_low(np.uint64(2**_WORD_BITS - 1))
    words[cursor] = low >> _WORD_BITS
    lane_sizes = cursor + 1 - lane_starts
    words = words.reshape(n_lanes, -1)[np.arange(n_steps + 1) < lane_sizes[:, None]]
    while len(overflowed := np.flatnonzero(words >> _WORD_BITS)):
        words[overflowed] -= 2**_WORD_BITS
        words[overflowed - 1] += 1
    return words.astype("<u4"), lane_sizes


def _decode_lanes(
    words: np.ndarray, lane_sizes: np.ndarray, n_steps: int, n_symbols: int
) -> np.ndarray:
    """Decode all lanes into a symbol array of shape (n_steps, n_lanes)."""
    n_lanes = len(lane_sizes)
    lane_ends = np.cumsum(lane_sizes, dtype=np.int64)
    model = _MixtureModel(n_symbols, n_lanes)
    words = np.insert(words, lane_ends, 0).astype(np.uint64)
    cursor = lane_ends - lane_sizes + np.arange(n_lanes) + 2
    code_offset = words[cursor - 2] << _WORD_BITS | words[cursor - 1]
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    symbols_by_step = np.empty((n_steps, n_lanes), np.int32)
    for symbols in symbols_by_step:
        model.predict()
        scale = width >> model.bits
        symbols[:] = model.find((code_offset // scale).astype(np.uint32))
        starts, sizes = model.take(symbols)
        code_offset -= scale * starts
        width = scale * sizes
        renorm_lanes = np.flatnonzero(width < 2**_WORD_BITS)
        read_pos = cursor[renorm_lanes]
        code_offset[renorm_lanes] = (
            code_offset[renorm_lanes] << _WORD_BITS | words[read_pos]
        )
        cursor[renorm_lanes] = read_pos + 1
        width[renorm_lanes] <<= _WORD_BITS
    return symbols_by_step
