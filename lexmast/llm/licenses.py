"""Detect license notices in documents using only built-in Spark functions.

A document matches a template if it contains enough of the template's three-word shingles. Texts are
split into windows that overlap by two words, so every shingle is fully contained in one window.
Each window's word bigrams are MinHashed into LSH bands and joined against the bands of the template
shingles. The resulting candidate templates are then verified against the full text.

Windows are short because notices can be short: "all rights reserved" is a single shingle, and it
must still cover enough of a window to produce a band collision.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from random import Random
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from lexmast.functions.text import lower_case
from lexmast.llm.license_templates import TEMPLATES, LicenseTemplate
from lexmast.operators.joins import lookup_join
from lexmast.scratch import checkpoint

SHINGLE_WORDS = 3

# A band is two 31-bit MinHash values, so its key fits in a long and no multiplication overflows.
_BAND_ROWS = 2
_HASH_BITS = 31
_HASH_MASK = 2**_HASH_BITS - 1


class LSHBanding(NamedTuple):
    """LSH parameters that bound the false negative rate per shingle in a window by ``miss_rate``.

    A template is missed only if all of its shingles in a text are missed, which is rarer still.
    """

    window_words: int = 5
    miss_rate: float = 1e-5

    @property
    def similarity(self) -> float:
        """The Jaccard similarity between the bigrams of a window and of a shingle it contains."""
        return (SHINGLE_WORDS - 1) / (self.window_words - 1)

    @property
    def n_bands(self) -> int:
        """The minimum number of bands needed to meet ``miss_rate``."""
        return math.ceil(
            math.log(self.miss_rate) / math.log(1 - self.similarity**_BAND_ROWS)
        )


def detect_licenses(documents: DataFrame, **parameters) -> DataFrame:
    """Return each row's ``doc_id``, its sorted ``licenses``, and their highest ``containment``.

    A text that is null, empty or has no notice gets no licenses and a containment of 0. Rows that
    share a ``doc_id`` each get the union of their licenses. Rows with a null ``doc_id`` are
    dropped, and empty input returns no rows. See ``matches`` for the parameters.
    """
    detected_df = (
        matches(documents, **parameters)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )
    return lookup_join(
        documents.select("doc_id").dropna(), detected_df, ["doc_id"], "left"
    ).select(
        "doc_id",
        coalesce("licenses", array()).alias("licenses"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def matches(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    banding: LSHBanding = LSHBanding(),
) -> DataFrame:
    """Return one row per ``doc_id`` and ``license``, with the ``containment`` of its best template.

    Containment is the fraction of a template's distinct shingles that occur in the text, ignoring
    case and punctuation. Only the highest-scoring license in each family is kept, including ties.
    Templates with fewer than three words never match.
    """
    if not (0 < min_containment <= 1 and 0 < banding.miss_rate < 1):
        raise ValueError("min_containment and miss_rate must lie between 0 and 1")
    if banding.window_words <= SHINGLE_WORDS or not templates:
        raise ValueError(
            f"templates and windows of over {SHINGLE_WORDS} words are required"
        )
    documents = documents.select("doc_id", "text")
    templates_df = _build_template_table(documents.sparkSession, templates)
    candidates = _find_candidate_templates(documents, templates_df, banding)

    # Shingle each text once, and only if it has candidate templates.
    texts = lookup_join(documents, candidates, ["doc_id"]).withColumn(
        "words", _tokenize("text")
    )
    texts = texts.select("doc_id", "templates", _shingles("words").alias("present"))
    pairs = lookup_join(
        texts.withColumn("template", explode("templates")), templates_df, ["template"]
    )
    containment = F.size(array_intersect("present", "shingles")) / F.size("shingles")
    family_max = F.max("containment").over(Window.partitionBy("doc_id", "family"))
    return (
        pairs.groupBy("doc_id", "family", "license")
        .agg(F.max(containment).alias("containment"))
        .filter(col("containment") >= min_containment)
        .withColumn("best", family_max)
        .filter(col("containment") == col("best"))
        .select("doc_id", "license", "containment")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = array(
        *[
            struct(lit(template_id), *map(lit, row))
            for template_id, row in enumerate(templates)
        ]
    )
    df = spark.range(1, numPartitions=1).select(inline(rows))
    df = df.toDF("template", *LicenseTemplate._fields).withColumn(
        "words", _tokenize("text")
    )
    shingles = array_distinct(_shingles("words")).alias("shingles")
    valid_df = df.filter(F.size("words") >= SHINGLE_WORDS)
    return checkpoint(valid_df.select("template", "license", "family", shingles))


def _find_candidate_templates(
    documents: DataFrame, templates_df: DataFrame, banding: LSHBanding
) -> DataFrame:
    """Return, per ``doc_id``, the ``templates`` with a shingle confirmed in a colliding window."""
    shingles = templates_df.select("template", explode("shingles").alias("shingle"))
    band_index = (
        _explode_bands(
            shingles.withColumn("window", split("shingle", " ")), SHINGLE_WORDS, banding
        )
        .groupBy("band")
        .agg(
            collect_set(struct("template", *_pair_column_names(SHINGLE_WORDS))).alias(
                "entries"
            )
        )
    )

    size = banding.window_words
    stride = banding.window_words - SHINGLE_WORDS + 1
    starts = _shingle_starts("words", stride)
    window = explode(transform(starts, lambda start: F.slice("words", start, size)))
    windows = documents.withColumn("words", _tokenize("text")).select(
        "doc_id", window.alias("window")
    )

    window_bigrams = [col(name) for name in _pair_column_names(size)]
    bigram_matches = [
        col("entry")[name].isin(*window_bigrams)
        for name in _pair_column_names(SHINGLE_WORDS)
    ]
    return (
        lookup_join(_explode_bands(windows, size, banding), band_index, ["band"])
        .withColumn("entry", explode("entries"))
        .filter(reduce(and_, bigram_matches))
        .groupBy("doc_id")
        .agg(collect_set("entry.template").alias("templates"))
    )


def _explode_bands(df: DataFrame, n_words: int, banding: LSHBanding) -> DataFrame:
    """Replace ``window`` with its bigram hashes and explode to one row per LSH ``band``."""
    bigram_hashes = {
        name: xxhash64(get("window", i), get("window", i + 1)).bitwiseAND(_HASH_MASK)
        for i, name in enumerate(_pair_column_names(n_words))
    }
    rng = Random(0)
    seeds = [rng.getrandbits(_BAND_ROWS * _HASH_BITS) for _ in range(banding.n_bands)]

    def shifted_minhash(band_row):
        multiplier = (
            shiftright("seed", band_row * _HASH_BITS)
            .bitwiseAND(_HASH_MASK)
            .bitwiseOR(1)
        )
        hashes = [
            (col(name) * multiplier).bitwiseAND(_HASH_MASK) for name in bigram_hashes
        ]
        return shiftleft(least(*hashes), band_row * _HASH_BITS)

    return (
        df.withColumns(bigram_hashes)
        .withColumn("seed", explode(lit(seeds)))
        .withColumn(
            "band", sum(shifted_minhash(band_row) for band_row in range(_BAND_ROWS))
        )
        .drop("window", "seed")
    )


def _pair_column_names(n_words: int) -> list[str]:
    return [f"pair_{i}" for i in range(n_words - 1)]


def _tokenize(text_col: str) -> Column:
    return array_remove(split(lower_case(col(text_col)), r"[^\p{L}\p{N}]+"), "")


def _shingle_starts(words_col: str, stride: int) -> Column:
    last_start = greatest(F.size(words_col) - SHINGLE_WORDS + 1, lit(1))
    return sequence(lit(1), last_start, lit(stride))


def _shingles(words_col: str) -> Column:
    def build_shingle(start):
        return array_join(F.slice(words_col, start, SHINGLE_WORDS), " ")

    return transform(_shingle_starts(words_col, 1), build_shingle)
