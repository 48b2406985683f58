"""Toxicity scoring with logistic regression on hashed word n-grams, trained with FTRL-proximal.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). All
labeled documents are used: they are hash-partitioned into shards of bounded size, each shard is
trained in one task, and the weights are averaged. L1 regularization keeps the weights sparse.

Feature values use sublinear term frequency, ``1 + log(count)``. Repeated abuse therefore outweighs
a single mention, and surrounding harmless text doesn't dilute it.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from lexmast import settings
from lexmast.llm import model_files
from lexmast.llm.arrays import chain, offsets_to_segment_ids, sigmoid
from lexmast.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    hash_strings,
    map_texts,
    split_words,
    text_batch_slices,
    estimate_row_bytes,
)
from lexmast.operators.joins import lookup_join
from lexmast.scratch import checkpoint

SHARD_BYTES = 16 * 2**20

_MODEL_FORMAT = "toxicity-1"

# 2 ** 21 weights cap the model size at 25 MB, even if all of them are nonzero.
_FEATURE_BITS = 21
_BIAS_INDEX = 0

# Words are paired with the next word (bigrams) and with the one after it (skip-grams).
_PAIR_DISTANCES = (1, 2)

# Word prefixes of these lengths are also features, so that inflected forms share weights.
_STEM_LENGTHS = (3, 5, 7)

_FEATURE_BATCH_BYTES = 2**20


class Example(NamedTuple):
    """The sparse feature vector of a text: distinct feature indices and their values."""

    features: np.ndarray
    values: np.ndarray


class Learner(NamedTuple):
    """FTRL-proximal optimizer, with per-weight learning rate ``alpha / (beta + sqrt_n)``.

    ``sqrt_n`` is the square root of the weight's sum of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.01
    epochs: int = 8

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the weights minimizing the regularized loss so far; zero where ``|z| <= l1``."""
        thresholded = np.minimum(np.maximum(z, -self.l1), self.l1) - z
        return thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)

    def fit(
        self, examples: list[Example], labels: list[int], n_features: int
    ) -> np.ndarray:
        """Train on one example at a time, reshuffling each epoch, and return the weights."""
        z_state, sqrt_n_state = np.zeros((2, n_features), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                features, values = examples[i]
                features = features.astype(np.int64)
                z = z_state.take(features)
                sqrt_n = sqrt_n_state.take(features)
                weights = self.weights(z, sqrt_n)
                gradient = (sigmoid((weights * values).sum()) - labels[i]) * values
                sqrt_n_state[features] = new_sqrt_n = np.sqrt(
                    sqrt_n * sqrt_n + gradient * gradient
                )
                z_state[features] = (
                    z + gradient - (new_sqrt_n - sqrt_n) / self.alpha * weights
                )
        return self.weights(z_state, sqrt_n_state)


class ToxicityModel(NamedTuple):
    """A sparse logistic regression model: feature indices and their nonzero weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty uses only the bias."""
        return map_texts(self._score, text, "double", _FEATURE_BATCH_BYTES)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        model_files.save(spark, path, _MODEL_FORMAT, **self._asdict())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        return cls(**model_files.load(spark, path, _MODEL_FORMAT))

    def _score(self, texts: pa.Array) -> pa.Array:
        weights = np.zeros(2**_FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        occurrences = _extract_feature_occurrences(texts)
        active_occurrences = occurrences[(weights != 0)[_to_feature_index(occurrences)]]
        features, values, offsets = _aggregate_features(active_occurrences, len(texts))
        logits = np.bincount(
            offsets_to_segment_ids(offsets), weights[features] * values, len(texts)
        )
        return pa.array(sigmoid(logits))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    learner: Learner = Learner(),
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train on the full text of every document whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null labels and null ids are ignored, and conflicting labels resolve to 1. Documents are not
    deduplicated, so each copy is a training example. If no document is labeled, all scores are
    0.5.
    """
    settings.require_positive(shard_bytes=shard_bytes, epochs=learner.epochs)
    labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    labels = checkpoint(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    examples = lookup_join(documents.select("doc_id", "text"), labels, ["doc_id"])
    n_shards = math.ceil(
        (examples.agg(F.sum(estimate_row_bytes())).first()[0] or 1) / shard_bytes
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        return _fit_shard(learner, shard)

    weights = (
        examples.withColumn("shard", pmod(xxhash64("doc_id"), n_shards).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight float")
        .groupBy("feature")
        .agg((F.sum("weight") / n_shards).cast("float").alias("weight"))
        .toArrow()
    )
    return ToxicityModel(weights["feature"].to_numpy(), weights["weight"].to_numpy())


def _fit_shard(learner: Learner, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    examples = []
    for batch_slice in text_batch_slices(shard["text"], _FEATURE_BATCH_BYTES):
        texts = shard["text"][batch_slice]
        features, values, offsets = _aggregate_features(
            _extract_feature_occurrences(texts), len(texts)
        )
        examples += [
            Example(features[start:end], values[start:end])
            for start, end in pairwise(offsets)
        ]
    weights = learner.fit(examples, shard["toxic"].to_pylist(), 2**_FEATURE_BITS)
    return pa.table(
        {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )


def _extract_feature_occurrences(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return all feature occurrences, packed as ``text_index << _FEATURE_BITS | feature_index``."""
    vocabulary, vocab_indices, offsets = split_words(texts, PUNCTUATION_SPLIT_TABLE)
    vocabulary = pc.utf8_lower(vocabulary.view(pa.string()))
    word_hashes = hash_strings(vocabulary)[vocab_indices]
    text_bits = offsets_to_segment_ids(offsets) << _FEATURE_BITS
    occurrences = [
        np.arange(len(texts)) << _FEATURE_BITS | _BIAS_INDEX,
        text_bits | _to_feature_index(word_hashes),
    ]
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[vocab_indices]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, stem_length).dictionary_encode()
        stem_hashes = chain(hash_strings(stems.dictionary), stem_length)[stems.indices]
        occurrences.append(
            (text_bits | _to_feature_index(stem_hashes)[vocab_indices])[
                word_lengths > stem_length
            ]
        )
    for distance in _PAIR_DISTANCES:
        pair_features = _to_feature_index(
            chain(word_hashes[:-distance] + distance, word_hashes[distance:])
        )
        occurrences.append(
            (text_bits[distance:] | pair_features)[
                text_bits[distance:] == text_bits[:-distance]
            ]
        )
    return np.concatenate(occurrences)


def _to_feature_index(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64) & (2**_FEATURE_BITS - 1)


def _aggregate_features(
    occurrences: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices, their values, and the per-text offsets."""
    distinct, counts = np.unique(occurrences, return_counts=True)
    offsets = np.searchsorted(distinct, np.arange(n_texts + 1) << _FEATURE_BITS)
    return (
        _to_feature_index(distinct).astype(np.int32),
        1 + np.log(counts.astype(np.float32)),
        offsets,
    )
