"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import codecs
import hashlib
import itertools
import json
import os
from functools import reduce
from operator import and_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession

from lexmast.llm.arrays import lengths_to_offsets, chain, expand_ranges, from_binary
from lexmast.llm.texts import (
    WHITE_SPACE,
    split_word_bytes,
    map_texts,
    text_batch_slices,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Preprocessing config of a tokenizer that drops whitespace and never merges a letter with trailing
# punctuation. Its output is the concatenation of per-word ids, so each word is encoded only once.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Split words before these characters, so "end." and "end," don't need separate cache entries.
_TRAILING_PUNCTUATION = b'!"#$%&)*,-./:;?@]_}'

# Matches a UTF-8 word of Latin-1 letters, for which normalization is just per-letter lowercasing.
_PLAIN_WORD_PATTERN = r"^([A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+$"

# Each worker caches the token ids of words up to _KEY_BYTES long, and resets the cache when it
# reaches _MAX_CACHED_WORDS. A full cache takes about 80 MB.
_KEY_BYTES = 24
_MAX_CACHED_WORDS = 1_500_000
_CACHE_SLOTS = 2**22

# The tokenizer's output is about 100x the size of its input, so keep batches small.
_TOKENIZER_BATCH_BYTES = 256 * 2**10

_SENTENCE_ENDS = (".", "!", "?", "\n", "。", "！", "？")


class Tokenizer:
    """A tokenizer that is loaded once on the driver and broadcast to all executors.

    Args:
        path: Path to the tokenizer JSON. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    Attributes:
        version: The file name and a hash of its content.
        dtype: The smallest little-endian unsigned type that fits every token id.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        content = file.read_bytes()
        self.version = f"{file.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        self.n_ids = tokenizers.Tokenizer.from_buffer(content).get_vocab_size()
        self.dtype = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        self._shared = spark.sparkContext.broadcast({"file": content})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, without special tokens. Null is empty."""
        return self._encoder().encode(texts)

    def count(self, text: Column | str) -> Column:
        """Count the tokens in each text, without truncation. Null counts as 0."""
        return map_texts(
            lambda texts: pa.array(np.diff(self.encode(texts)[1])), text, "long"
        )

    def sentence_ends(self) -> np.ndarray:
        """Return a boolean mask, indexed by token id, of tokens that end a sentence or line."""
        tokenizer = tokenizers.Tokenizer.from_buffer(self._shared.value["file"])
        decoder = tokenizer.decoder or tokenizers.decoders.ByteLevel()
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        is_sentence_end = np.zeros(self.n_ids, bool)
        for token, token_id in tokenizer.get_vocab().items():
            decoded = decoder.decode([token.removesuffix(word_suffix)])
            is_sentence_end[token_id] = decoded.rstrip("\"')").endswith(_SENTENCE_ENDS)
        return is_sentence_end

    def _encoder(self) -> "_Encoder":
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(worker_state["file"], self.dtype)
        return worker_state["encoder"]


class _WordCache:
    """A direct-mapped cache from words to token ``ids``, with entry offsets in ``bounds``.

    Entry 0 marks a cache miss. Each word hashes to one slot, and a collision evicts the earlier
    word. Unlike a dict, this supports vectorized lookup of a whole vocabulary.
    """

    def __init__(self, dtype: np.dtype, capacity: int):
        self.ids = np.empty(0, dtype)
        self.bounds = np.zeros(2, np.int32)
        self._keys = np.zeros((capacity + 1, _KEY_BYTES // 8), np.uint64)
        self._entry_at = np.zeros(_CACHE_SLOTS, np.int32)

    def has_room_for(self, words: pa.Array) -> bool:
        return len(self.bounds) - 1 + len(words) <= len(self._keys)

    def find(self, words: pa.Array) -> np.ndarray:
        keys, slots, fits_key = self._address(words)
        entries = self._entry_at.take(slots)
        key_matches = reduce(and_, (self._keys.take(entries, axis=0) == keys).T)
        return entries * (key_matches & fits_key)

    def add(self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        keys, slots, fits_key = self._address(words)
        entries = len(self.bounds) - 1 + np.arange(len(words))
        self._keys[entries], self._entry_at[slots[fits_key]] = keys, entries[fits_key]
        self.bounds = np.append(
            self.bounds, (len(self.ids) + offsets[1:]).astype(np.int32)
        )
        self.ids = np.append(self.ids, ids)
        return entries

    @staticmethod
    def _address(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's space-padded key, its hash slot, and whether it fits in the key."""
        padded = pc.ascii_rpad(
            pc.binary_slice(words, 0, _KEY_BYTES).view(pa.string()), _KEY_BYTES
        )
        keys = from_binary(padded, "u8")[0].reshape(-1, _KEY_BYTES // 8)
        slots = reduce(chain, keys.T).view(np.int64) & (_CACHE_SLOTS - 1)
        return keys, slots, pc.binary_length(words).to_numpy() <= _KEY_BYTES


class _Encoder:
    def __init__(self, file: bytes, dtype: np.dtype):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(file)
        self._library.no_truncation()
        self._library.no_padding()
        self._dtype = dtype
        self._is_wordwise = _is_wordwise(json.loads(file))
        self._memory = _WordCache(dtype, _MAX_CACHED_WORDS)
        # The byte-level model represents each UTF-8 byte of a letter as a separate character.
        pre_tokenize = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False
        ).pre_tokenize_str
        letters = "".join(filter(str.isalpha, map(chr, range(256))))
        byte_to_char = dict(
            zip(letters.encode(), pre_tokenize(letters)[0][0], strict=True)
        )
        self._alphabet = "".join(byte_to_char.get(byte, " ") for byte in range(256))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._is_wordwise:
            return self._encode_each(texts)
        content, offsets = from_binary(texts)
        content = content.tobytes().translate(
            bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
        )
        is_punct = np.frombuffer(
            content.translate(_build_byte_mask(_TRAILING_PUNCTUATION)), bool
        )
        content = np.frombuffer(content, np.uint8)
        punct_idx = np.flatnonzero(is_punct)
        prev_byte = content[punct_idx - 1] | 0x20
        lead_byte = content.take(punct_idx - 2, mode="clip")
        follows_letter = (prev_byte - ord("a") < 26) | (lead_byte == 0xC3) & (
            prev_byte != 0xB7
        )
        words = split_word_bytes(content, offsets, punct_idx[follows_letter])

        entries = self._recall(words.vocabulary)
        starts = self._memory.bounds[entries]
        ends = self._memory.bounds[entries + 1]
        starts, lengths = starts.take(words.entries), (ends - starts).take(
            words.entries
        )
        return (
            self._memory.ids.take(expand_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _recall(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache entry, tokenizing only the cache misses."""
        if not self._memory.has_room_for(vocabulary):
            self._memory = _WordCache(
                self._dtype, max(_MAX_CACHED_WORDS, len(vocabulary))
            )
        is_plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
        lowercased = pc.utf8_lower(vocabulary.filter(is_plain).view(pa.string())).view(
            pa.binary()
        )
        words = pc.replace_with_mask(vocabulary, is_plain, lowercased)
        entries = self._memory.find(words)
        is_plain = np.asarray(is_plain)
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_each),
        ):
            misses = np.flatnonzero(mask & (entries == 0))
            entries[misses] = self._memory.add(
                words.take(misses), *encode(words.take(misses))
            )
        return entries

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        joined = b" ".join(words.to_numpy(zero_copy_only=False))
        byte_level_text, _ = codecs.charmap_decode(joined, "strict", self._alphabet)
        word_tokens = list(map(self._library.model.tokenize, byte_level_text.split()))
        ids = np.array(
            [token.id for tokens in word_tokens for token in tokens], self._dtype
        )
        return ids, lengths_to_offsets(list(map(len, word_tokens)))

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.binary()).fill_null(b"")
        encoded = []
        for batch_slice in text_batch_slices(texts, _TOKENIZER_BATCH_BYTES):
            raw_texts = texts[batch_slice].to_numpy(zero_copy_only=False)
            strings = [text.decode(errors="replace") for text in raw_texts]
            encodings = self._library.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded += [encoding.ids for encoding in encodings]
        ids = np.fromiter(itertools.chain.from_iterable(encoded), self._dtype)
        return ids, lengths_to_offsets(list(map(len, encoded)))


def _build_byte_mask(characters: bytes) -> bytes:
    return bytes(code in characters for code in range(256))


def _is_wordwise(config: dict) -> bool:
    """Check whether splitting at whitespace and ``_TRAILING_PUNCTUATION`` is known to keep ids."""
    delimiters = set((WHITE_SPACE + _TRAILING_PUNCTUATION).decode())
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and not any(
            token["single_word"] or delimiters & set(token["content"])
            for token in config["added_tokens"]
        )
    )
