"""Word- and document-level language identification with a linear-chain conditional random field.

A word's features are its affixes, its character n-grams, and its lexicon membership. Each line of
a text is one chain, and forward-backward computes per-word marginals, so the language can switch
mid-line. Training labels are document-level, so transitions are learned from synthetic
code-switched chains built by concatenating passages in different languages.
"""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, regexp_extract_all, xxhash64

from lexmast import settings
from lexmast.llm import model_files
from lexmast.llm.arrays import (
    lengths_to_offsets,
    chain,
    expand_ranges,
    from_binary,
    offsets_to_segment_ids,
)
from lexmast.llm.crf import LinearChainCRF, Features, CRFTrainer, forward_backward
from lexmast.llm.texts import (
    TokenizedTexts,
    split_word_bytes,
    hash_strings,
    map_texts,
    make_translation_table,
)
from lexmast.operators.joins import lookup_join
from lexmast.operators.ranking import top_n_per_group

_log = logging.getLogger(__name__)

UNDETERMINED = "und"

_MODEL_FORMAT = "language-1"

_N_FEATURES = 2**18
_N_NGRAM_SIZES = 3
_AFFIX_SIZES = (3, 4, 5)
_LETTERS_ONLY_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)

# A training passage has at most 200 characters and ends at whitespace where possible.
_PASSAGE_PATTERN = r"(?s).{1,199}(?:\s|\z)|.{1,200}"

# Minimum count in a language's passages for a word to enter its lexicon. Rarer words serve as
# out-of-vocabulary training examples.
_LEXICON_MIN_COUNT = 3

# Longer lines are split into multiple chains. Chains are processed in lockstep, so the longest one
# determines the number of steps.
_MAX_CHAIN_WORDS = 1_024

_PASSAGES_PER_CHAIN = 3
_PASSAGES_PER_STEP = 96

# The inference batch size in bytes is this value divided by the number of languages.
_MAX_BATCH_CELLS = 4 * 2**20


class Lexicon(NamedTuple):
    """Sorted word hashes, each paired with a hash of the languages whose lexicons contain it."""

    words: np.ndarray
    listings: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's language-set hash, or 0 if it is out of vocabulary."""
        indices = np.searchsorted(self.words, hashes)
        in_lexicon = np.append(self.words, np.uint64(0))[indices] == hashes
        return np.append(self.listings, np.uint64(0))[indices] * in_lexicon


class LanguageModel(NamedTuple):
    """A fitted model: 1 MB of weights per language, plus a lexicon bounded by the sample size."""

    languages: list[str]
    lexicon: Lexicon
    field: LinearChainCRF

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the document-level ``lang``, ``score`` and ``n_switches``.

        The predicted language has the highest expected fraction of the words, with ties broken
        alphabetically, and the score is that fraction. Null texts and texts without letters are
        ``UNDETERMINED`` with score 0, as is every text if the model was trained on no languages.
        """
        return self._apply(
            self._summarize, text, "lang string, score double, n_switches long"
        )

    def label_words(self, text: Column | str) -> Column:
        """Return an array of each lowercased ``word``, its top ``lang`` and its ``probability``."""
        word_type = "struct<word: string, lang: string, probability: double>"
        return self._apply(self._list_words, text, f"array<{word_type}>")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        arrays = self.lexicon._asdict() | vars(self.field)
        model_files.save(spark, path, _MODEL_FORMAT, languages=self.languages, **arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        arrays = model_files.load(spark, path, _MODEL_FORMAT)
        languages = arrays["languages"].tolist()
        crf = LinearChainCRF(_N_FEATURES, len(languages))
        crf.weights, crf.transitions = arrays["weights"], arrays["transitions"]
        return cls(languages, Lexicon(arrays["words"], arrays["listings"]), crf)

    def _apply(self, func, text, result_type):
        return map_texts(
            func, text, result_type, _MAX_BATCH_CELLS // max(4, len(self.languages))
        )

    def _marginals(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        words, line_offsets = _tokenize(texts)
        scores = self.field.scores(_extract_features(words.vocabulary, self.lexicon))
        scores = scores.take(words.entries, axis=0)
        return (
            words,
            forward_backward(
                scores, self.field.transitions, _chain_offsets(line_offsets)
            )[0],
        )

    def _summarize(self, texts: pa.Array) -> pa.Array:
        words, marginals = self._marginals(texts)
        text_ids = offsets_to_segment_ids(words.bounds)
        n_words = np.diff(words.bounds)
        totals = np.array(
            [np.bincount(text_ids, probs, len(texts)) for probs in marginals.T]
        )
        lang = np.where(
            n_words > 0, np.array(self.languages)[totals.argmax(axis=0)], UNDETERMINED
        )
        score = np.minimum(totals.max(axis=0) / np.maximum(n_words, 1), 1)
        is_switch = (np.diff(marginals.argmax(axis=1)) != 0) & (np.diff(text_ids) == 0)
        fields = {
            "lang": lang,
            "score": score * (lang != UNDETERMINED),
            "n_switches": np.bincount(text_ids[1:][is_switch], minlength=len(texts)),
        }
        return pa.record_batch(fields).to_struct_array()

    def _list_words(self, texts: pa.Array) -> pa.Array:
        words, marginals = self._marginals(texts)
        fields = {
            "word": words.vocabulary.take(words.entries),
            "lang": pa.array(self.languages).take(marginals.argmax(axis=1)),
            "probability": marginals.max(axis=1),
        }
        return pa.ListArray.from_arrays(
            words.bounds, pa.record_batch(fields).to_struct_array()
        )


def fit(
    labeled_df: DataFrame, max_passages: int = 8_000, epochs: int = 2
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    Args:
        max_passages: Sample size, in passages of at most 200 characters. Passages are sampled by
            hash, evenly across languages, from any position in half as many documents. Duplicate
            passages count once. If the sample is empty, the model always predicts ``UNDETERMINED``.
    """
    settings.require_positive(max_passages=max_passages, epochs=epochs)
    sample = _sample_passages(labeled_df, max_passages)
    languages, passage_labels = np.unique(
        sample["lang"].to_pylist(), return_inverse=True
    )
    languages = languages.tolist() or [UNDETERMINED]
    words, _ = _tokenize(sample["passage"])
    labels = passage_labels[offsets_to_segment_ids(words.bounds)]
    lexicon = _build_lexicon(words, labels, len(languages))

    model = LanguageModel(
        languages, lexicon, LinearChainCRF(_N_FEATURES, len(languages))
    )
    trainer = CRFTrainer(model.field)
    features = _extract_features(words.vocabulary, lexicon)
    rng = np.random.default_rng(0)
    order = np.concatenate([rng.permutation(len(sample)) for _ in range(epochs)])
    for start in range(0, len(order), _PASSAGES_PER_STEP):
        word_idx, chain_offsets = _build_code_switched_chains(
            words.bounds, order[start : start + _PASSAGES_PER_STEP], rng
        )
        trainer.step(
            features.take(words.entries[word_idx]), labels[word_idx], chain_offsets
        )
    return model


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the rows whose text is in one of ``languages`` (default: any the model supports).

    Null texts and texts without letters are always dropped. A model trained on no languages has no
    basis for rejecting other texts, so they are all kept unless ``languages`` is specified.
    """
    if model.languages == [UNDETERMINED] and not languages:
        _log.warning(
            "the model has learned no language, so every text with a letter is kept"
        )
        return documents.filter(col("text").rlike(r"\p{L}"))
    prediction = model.identify("text")
    is_target = (
        prediction["lang"].isin(languages)
        if languages
        else prediction["lang"] != UNDETERMINED
    )
    return documents.filter(is_target & (prediction["score"] >= min_score))


def _sample_passages(labeled_df: DataFrame, max_passages: int) -> pa.Table:
    # Sample documents without reading the text column, and downsample IDs before the shuffle.
    labeled_df = labeled_df.select("doc_id", "lang", "text")
    n_documents = (max_passages + 1) // 2
    ids = labeled_df.drop("text").dropna()
    is_candidate = pmod(xxhash64("doc_id"), col("count")) < 2 * n_documents
    candidate_ids = (
        lookup_join(ids, ids.groupBy("lang").count(), ["lang"])
        .filter(is_candidate)
        .drop("count")
    )
    sampled_ids = _stratified_sample(candidate_ids, n_documents)
    passage = explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    passages = lookup_join(labeled_df, sampled_ids, ["doc_id", "lang"]).select(
        "lang", passage
    )
    return _stratified_sample(
        passages.filter(col("passage").rlike(r"\p{L}")), max_passages
    ).toArrow()


def _stratified_sample(df: DataFrame, n: int) -> DataFrame:
    """Sample at most ``n`` distinct rows, round-robin across ``lang`` values."""
    ranked = top_n_per_group(df.distinct(), ["lang"], [xxhash64(*df.columns)], n)
    return ranked.orderBy("place", "lang").limit(n).drop("place")


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the lowercased words that contain a letter, and the word offset of each line."""
    content, text_byte_offsets = from_binary(texts)
    line_byte_offsets = np.union1d(
        text_byte_offsets, np.flatnonzero(content == ord("\n"))
    )
    letters = np.frombuffer(content.tobytes().translate(_LETTERS_ONLY_TABLE), np.uint8)
    vocabulary, token_ids, line_offsets = split_word_bytes(letters, line_byte_offsets)
    vocabulary = pc.utf8_lower(vocabulary.view(pa.string()))
    is_word = np.asarray(pc.match_substring_regex(vocabulary, r"\pL"))[token_ids]
    line_offsets = lengths_to_offsets(is_word)[line_offsets]
    text_offsets = line_offsets[np.searchsorted(line_byte_offsets, text_byte_offsets)]
    return TokenizedTexts(vocabulary, token_ids[is_word], text_offsets), line_offsets


def _chain_offsets(line_offsets: np.ndarray) -> np.ndarray:
    """Return chain offsets, splitting lines longer than ``_MAX_CHAIN_WORDS`` into several."""
    n_chains = (np.diff(line_offsets) + _MAX_CHAIN_WORDS - 1) // _MAX_CHAIN_WORDS
    offsets_in_line = (
        expand_ranges(np.zeros_like(n_chains), n_chains) * _MAX_CHAIN_WORDS
    )
    return np.append(
        np.repeat(line_offsets[:-1], n_chains) + offsets_in_line, line_offsets[-1]
    )


def _extract_features(vocabulary: pa.Array, lexicon: Lexicon) -> Features:
    """Hash each word's character n-grams, affixes, lexicon membership and identity to features."""
    # Pad each word with spaces as boundary markers, so the n-grams include the shortest affixes.
    padded, _ = from_binary(pc.binary_join_element_wise("", vocabulary, "", " "))
    code_points = np.frombuffer(padded.tobytes().decode().encode("utf-32-le"), "<u4")
    sizes = pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 2
    offsets = lengths_to_offsets(sizes)
    starts = offsets[:-1]
    ends = offsets[1:]
    positions = np.arange(len(code_points))
    last_positions = np.repeat(ends - 1, sizes)

    hashes = hash_strings(vocabulary)
    word_features = [hashes, lexicon.look_up(hashes)]
    position_features = []
    ngrams = np.ones(len(code_points), np.uint64)
    for size in range(1, max(_AFFIX_SIZES) + 2):
        ngrams = chain(
            ngrams, code_points[np.minimum(positions + size - 1, last_positions)]
        )
        if size <= _N_NGRAM_SIZES:
            position_features.append(ngrams)
        if size - 1 in _AFFIX_SIZES:
            word_features += [
                ngrams[starts],
                chain(ngrams[np.maximum(ends - size, starts)], 1),
            ]

    offsets = lengths_to_offsets(sizes * len(position_features) + len(word_features))
    feature_ids = np.empty(offsets[-1], np.int64)
    for i, values in enumerate(word_features):
        feature_ids[offsets[:-1] + i] = values & (_N_FEATURES - 1)
    ngram_idx = expand_ranges(
        offsets[:-1] + len(word_features), sizes * len(position_features)
    )
    feature_ids[ngram_idx] = np.column_stack(position_features).ravel() & (
        _N_FEATURES - 1
    )
    return Features(feature_ids, offsets)


def _build_lexicon(
    words: TokenizedTexts, labels: np.ndarray, n_languages: int
) -> Lexicon:
    hashes, hash_idx = np.unique(hash_strings(words.vocabulary), return_inverse=True)
    lang_hashes = np.zeros(len(hashes), np.uint64)
    for label in range(n_languages):
        counts = np.bincount(
            hash_idx[words.entries[labels == label]], minlength=len(hashes)
        )
        lang_hashes = np.where(
            counts >= _LEXICON_MIN_COUNT, chain(lang_hashes, label + 1), lang_hashes
        )
    return Lexicon(hashes[lang_hashes > 0], lang_hashes[lang_hashes > 0])


def _build_code_switched_chains(
    offsets: np.ndarray, passage_idx: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices and offsets of chains built from one random span per passage."""
    sizes = np.diff(offsets)[passage_idx]
    lengths = np.minimum(sizes, 1 + rng.integers(0, 2 * sizes + 1))
    starts = offsets[passage_idx] + rng.integers(0, sizes - lengths + 1)
    span_offsets = lengths_to_offsets(lengths)
    return expand_ranges(starts, lengths), np.append(
        span_offsets[:-1:_PASSAGES_PER_CHAIN], span_offsets[-1]
    )
