"""Tests for license detection against a brute-force comparison of every template and text."""

import random
import re

import pytest

from lexmast.llm import licenses, queries
from lexmast.llm.license_templates import TEMPLATES
from tests.llm import corpus


def _shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def _scan(rows):
    template_shingles = [(template, _shingles(template.text)) for template in TEMPLATES]
    for doc_id, text in rows:
        doc_shingles = _shingles(text)
        containments = [
            (template, len(shingles & doc_shingles) / len(shingles))
            for template, shingles in template_shingles
        ]
        matches = {
            template.license: containment
            for template, containment in containments
            if 0.8
            <= containment
            == max(c for other, c in containments if other.family == template.family)
        }
        if doc_id is not None:
            yield doc_id, sorted(matches), max(matches.values(), default=0.0)


@pytest.mark.parametrize("limits", [(500_000, 500_000), (20, 5_000)])
def test_detects_exact_and_edited_notices_at_any_position(spark, set_limits, limits):
    set_limits(*limits)
    texts = [
        corpus.generate_text(0, 20_000) + " ALL\nRIGHTS -- RESERVED",
        "all rights",
        "rights all reserved",
    ]
    for seed, template in enumerate(TEMPLATES * 6):
        rng = random.Random(seed)
        words = template.text.split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "other"
        texts.append(
            f"{corpus.generate_text(seed, seed % 7)} {' '.join(words)} {corpus.generate_text(seed, seed % 4)}"
        )
    rows = corpus.make_edge_case_rows() + list(enumerate(texts, 100))
    assert sorted(
        licenses.detect_licenses(corpus.make_dataframe(spark, rows)).collect()
    ) == sorted(_scan(rows))


def test_each_template_matches_only_its_own_license(spark):
    documents = corpus.make_dataframe(
        spark, enumerate(template.text for template in TEMPLATES)
    )
    expected = [
        (doc_id, template.license, 1.0) for doc_id, template in enumerate(TEMPLATES)
    ]
    assert sorted(licenses.matches(documents).collect()) == expected


def test_lsh_banding_achieves_expected_recall(spark):
    templates = [
        licenses.LicenseTemplate(str(n), str(n), corpus.generate_text(n, 3, 10**6))
        for n in range(400)
    ]
    rows = [
        (n, f"a{n} b{n} c{n} {template.text} d{n} e{n}")
        for n, template in enumerate(templates)
    ]
    banding = licenses.LSHBanding(miss_rate=0.25)
    n_matches = licenses.matches(
        corpus.make_dataframe(spark, rows), templates, banding=banding
    ).count()
    assert n_matches / len(rows) == pytest.approx(1 - 0.75**banding.n_bands, abs=0.06)


def test_empty_input_returns_no_licenses(spark):
    assert licenses.detect_licenses(corpus.make_dataframe(spark, [])).collect() == []


def test_licenses_match_reference_on_sample_data(spark, larger_sample_dir):
    rows = corpus.read_table_rows(larger_sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, ",".join(names), containment)
        for doc_id, names, containment in _scan(rows)
    ]
    assert len({names for _, names, _ in expected}) > 4
    assert sorted(
        queries.document_licenses(spark, larger_sample_dir).collect()
    ) == sorted(expected)
