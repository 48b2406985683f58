"""Detect and redact credentials using regex rules and a character-level CNN.

Rule matches are always reported as findings. Any other long token that isn't a plain word is a
candidate. The network scores every match and candidate in context, and a candidate becomes a
finding if its calibrated score reaches a threshold chosen to meet a target recall on held-out
secrets.
"""

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    inline,
    left,
    length,
    lit,
    make_valid_utf8,
    right,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from lexmast import settings
from lexmast.llm import model_files
from lexmast.llm.arrays import sigmoid
from lexmast.llm.char_cnn import (
    AFTER_CHARS,
    BEFORE_CHARS,
    CharCNN,
    Snippet,
    calibrate,
    threshold_for_recall,
)
from lexmast.llm.secret_examples import generate_examples
from lexmast.llm.texts import map_texts
from lexmast.operators.joins import lookup_join
from lexmast.operators.sizing import coalesce_large_scan
from lexmast.scratch import checkpoint_to_parquet


class Rule(NamedTuple):
    """A regex rule. The last group of ``pattern`` is a finding if it has at least ``min_chars``.

    ``hint`` is a much faster prefilter regex that matches every text containing a finding.
    """

    kind: str
    pattern: re.Pattern
    min_chars: int
    hint: str


_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""(?ai)({_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, 12, f"(?i){_KEYWORDS}"),
    Rule("access", re.compile("(AKIA[A-Z0-9]+)"), 18, "AKIA"),
    Rule("hex", re.compile("([0-9a-f]{16,})"), 16, "[0-9a-f]{16}"),
)

# The kind assigned to findings detected by the network rather than by a rule.
LEARNED_KIND = "learned"
KINDS = (*(rule.kind for rule in RULES), LEARNED_KIND)

_TOKEN_PATTERN = re.compile("[A-Za-z0-9][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9]={0,2}")
_NON_WORD_PATTERN = re.compile("[0-9]|[a-z][A-Z]")

# Numbers, and names containing one short number, such as hostnames and email usernames.
_BENIGN_PATTERN = re.compile(
    "[0-9./-]+|[A-Z]?[a-z._-]+[0-9]{1,4}[a-z._-]*|[A-Z._-]+[0-9]{1,4}[A-Z._-]*"
)

# Examples with longer values are excluded to bound the size of the collected sample.
_MAX_EXAMPLE_CHARS = 512

_MODEL_FORMAT = "secrets-1"

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
            "match_start": pa.int64(),
        }
    )
)
_EXAMPLES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(Snippet._fields, pa.string()) | {"is_secret": pa.bool_()})
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    match_start: int

    def snippet(self, text: str) -> Snippet:
        before = text[max(self.start - BEFORE_CHARS, 0) : self.start]
        return Snippet(
            before, text[self.start : self.end], text[self.end : self.end + AFTER_CHARS]
        )


class Detector(NamedTuple):
    """A fitted network with its linear logit calibration and decision threshold."""

    network: CharCNN
    calibration: np.ndarray
    threshold: float

    def scores(self, snippets: list[Snippet]) -> np.ndarray:
        """Return the probability that each snippet's value is a secret."""
        return sigmoid(np.polyval(self.calibration, self.network.logits(snippets)))

    def findings(self, text: Column | str) -> Column:
        """Return an array of the text's findings, with ``kind``, ``start``, ``end`` and ``score``.

        The full text is scanned. Offsets are in code points, end exclusive. Findings are sorted by
        start and then in ``KINDS`` order, and those of different kinds may overlap. A null or empty
        text yields an empty array.

        ``start`` is the offset of the secret itself. Each finding also has ``match_start``, the
        offset of the full match, which for an assignment begins earlier, at the keyword.
        """
        return map_texts(
            lambda texts: pa.array(self._find(texts), _FINDINGS_TYPE),
            text,
            from_arrow_type(_FINDINGS_TYPE),
        )

    def redacted(self, text: Column | str, placeholder: str = "[SECRET]") -> Column:
        """Replace each run of overlapping findings with ``placeholder``, preserving nulls."""

        def redact_batch(texts):
            pairs = zip(texts.to_pylist(), self._find(texts))
            return pa.array(
                [_redact_text(text, findings, placeholder) for text, findings in pairs],
                pa.string(),
            )

        return map_texts(redact_batch, text, "string")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the detector's parameters to a new file. No training examples are stored."""
        params = {"calibration": self.calibration, "threshold": self.threshold}
        model_files.save(spark, path, _MODEL_FORMAT, **params, **self.network.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load a detector written by ``save``."""
        arrays = model_files.load(spark, path, _MODEL_FORMAT)
        network = CharCNN(np.random.default_rng(0))
        network.weights = {name: arrays[name] for name in network.weights}
        return cls(network, arrays["calibration"], float(arrays["threshold"]))

    def _find(self, texts: pa.Array) -> list[list[tuple]]:
        candidates = list(_iter_candidates(texts))
        findings = [[] for _ in range(len(texts))]
        scores = self.scores([snippet for _, _, snippet in candidates])
        for (row_idx, span, _), score in zip(candidates, scores.tolist()):
            if span.kind != LEARNED_KIND or score >= self.threshold:
                findings[row_idx].append(
                    (span.kind, span.start, span.end, score, span.match_start)
                )
        return findings


def fit(
    examples: DataFrame,
    min_recall: float = 0.98,
    max_examples: int = 10_000,
    epochs: int = 4,
) -> Detector:
    """Train on labelled findings with the columns ``before``, ``value``, ``after``, ``is_secret``.

    A quarter of the values are held out for calibration. The threshold is 0.5, lowered as needed to
    reach ``min_recall`` on the held-out secrets. Null context is treated as empty, rows without a
    value or label are dropped, and rows are deduplicated. Raises ``ValueError`` unless the training
    and held-out splits each contain both classes.

    Args:
        max_examples: The maximum sample size. Rows are sampled by hash.
    """
    settings.require_positive(max_examples=max_examples, epochs=epochs)
    if not 0 < min_recall <= 1:
        raise ValueError(f"min_recall must be above 0 and at most 1, not {min_recall}")
    examples = examples.select(
        right("before", lit(BEFORE_CHARS)).alias("before"),
        "value",
        left("after", lit(AFTER_CHARS)).alias("after"),
        col("is_secret").cast("boolean"),
    )
    valid_df = examples.fillna("", ["before", "after"]).dropna()
    valid_df = valid_df.where(length("value") <= _MAX_EXAMPLE_CHARS).distinct()
    sample = valid_df.orderBy(xxhash64(*valid_df.columns)).limit(max_examples).collect()

    snippets = [Snippet(*row[:-1]) for row in sample]
    labels = np.array([row.is_secret for row in sample], bool)
    held_out = np.array(
        [zlib.crc32(row.value.encode()) % 4 == 0 for row in sample], bool
    )
    if len(set(zip(labels, held_out))) < 4:
        raise ValueError(
            "there are too few examples of secrets, or of harmless strings"
        )
    rng = np.random.default_rng(0)
    network = CharCNN(rng)
    network.train(list(compress(snippets, ~held_out)), labels[~held_out], epochs, rng)
    logits = network.logits(compress(snippets, held_out))
    labels = labels[held_out]
    calibration = calibrate(logits, labels)
    scores = sigmoid(np.polyval(calibration, logits))
    threshold = min(0.5, threshold_for_recall(scores[labels], min_recall))
    return Detector(network, calibration, threshold)


def redact(documents: DataFrame, detector: Detector) -> DataFrame:
    """Redact the ``text`` column and recompute ``n_chars`` if that column is present."""
    redacted_df = documents.withColumn("text", detector.redacted("text"))
    if "n_chars" not in documents.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def bootstrap_examples(
    documents: DataFrame, max_documents: int = 2_000, n_generated: int = 7_000
) -> DataFrame:
    """Build labelled examples for ``fit`` when no reviewed findings are available.

    In a sample of documents, assignments and access keys are labelled as secrets, and numbers and
    names as benign. Synthetic examples of other formats use the same documents as context.
    """
    documents = documents.select("doc_id", "text")
    shuffled_ids = coalesce_large_scan(documents.select("doc_id")).orderBy(
        xxhash64("doc_id")
    )
    sampled_ids = shuffled_ids.limit(max_documents).distinct()
    sample_df = lookup_join(documents, sampled_ids, ["doc_id"]).select(
        make_valid_utf8("text").alias("text")
    )
    sample_df = checkpoint_to_parquet(sample_df.dropna(), "sample")
    example_type = from_arrow_type(_EXAMPLES_TYPE)
    rule_labelled_df = sample_df.select(
        inline(map_texts(_label_by_rule, "text", example_type))
    )

    excerpt = substring("text", (length("text") / 2).cast("int"), 3 * BEFORE_CHARS)
    contexts_df = (
        sample_df.select(excerpt.alias("prose"))
        .distinct()
        .orderBy("prose")
        .limit(max_documents)
    )
    generated = generate_examples(
        contexts_df.toArrow()["prose"].to_pylist(), n_generated
    )
    rows = pa.array(
        [(*snippet, label) for snippet, label in generated], _EXAMPLES_TYPE.value_type
    )
    return rule_labelled_df.unionByName(
        sample_df.sparkSession.createDataFrame(pa.Table.from_struct_array(rows))
    )


def _iter_candidates(texts: pa.Array) -> Iterator[tuple[int, _Span, Snippet]]:
    """Yield the row index, span and snippet of every rule match and other candidate, in order."""
    hints = [*(rule.hint for rule in RULES), _NON_WORD_PATTERN.pattern]
    hint_matches = np.array(
        [pc.match_substring_regex(texts, hint).fill_null(False) for hint in hints]
    )
    for row_idx in np.flatnonzero(hint_matches.any(axis=0)).tolist():
        text = texts[row_idx].as_py()
        spans = [
            _Span(rule.kind, *match.span(rule.pattern.groups), match.start())
            for rule in compress(RULES, hint_matches[:, row_idx])
            for match in rule.pattern.finditer(text)
            if len(match[rule.pattern.groups]) >= rule.min_chars
        ]
        if hint_matches[-1, row_idx]:
            spans += _find_unmatched_candidates(text, sorted(spans, key=_span_sort_key))
        for span in sorted(spans, key=_span_sort_key):
            yield row_idx, span, span.snippet(text)


def _find_unmatched_candidates(text: str, rule_spans: list[_Span]) -> list[_Span]:
    """Return the non-word tokens not contained in any of ``rule_spans``, which must be sorted."""
    starts = [span.start for span in rule_spans]
    running_max_end = [0, *accumulate((span.end for span in rule_spans), max)]
    return [
        _Span(LEARNED_KIND, *token.span(), token.start())
        for token in _TOKEN_PATTERN.finditer(text)
        if _NON_WORD_PATTERN.search(token[0])
        and running_max_end[bisect_right(starts, token.start())] < token.end()
    ]


def _span_sort_key(span: _Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


def _label_by_rule(texts: pa.Array) -> pa.Array:
    examples = [[] for _ in range(len(texts))]
    for row_idx, span, snippet in _iter_candidates(texts):
        is_secret = span.kind in ("assign", "access")
        if is_secret or _BENIGN_PATTERN.fullmatch(snippet.value):
            examples[row_idx].append((*snippet, is_secret))
    return pa.array(examples, _EXAMPLES_TYPE)


def _redact_text(
    text: str | None, findings: list[tuple], placeholder: str
) -> str | None:
    parts, cursor = [], 0
    for _, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if findings else text
