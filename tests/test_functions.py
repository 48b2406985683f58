"""Test tokenization, numeric parsing, UTC date conversion and numerically stable means."""

import unicodedata
from collections import Counter
from datetime import UTC, date, datetime
from itertools import groupby

from pyspark.sql.functions import avg, lit

from lexmast.functions.dates import utc_date
from lexmast.functions.fields import parse_double, parse_int
from lexmast.functions.sums import stable_mean
from lexmast.functions.text import first_word, last_word, words
from lexmast.operators.words import count_unicode_words
from tests.comparing import assert_rows_equal
from tests.made_up import INF, NAN, make_timestamp

TOKENIZATION_CASES = {
    "Well, Prince, don't-stop 1812": "well prince don t stop",
    "Natásha Straße": "nat sha stra e",
    "a_b x2y": "a b x y",
    "  the THE": "the the",
    "İstanbul 5\u212a TITLE": "i stanbul k title",
    "📖": "",
    "": "",
}


def make_lines_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "line string")


def test_words_extracts_ascii_tokens_after_unicode_lowercasing(spark):
    actual = make_lines_df(spark, TOKENIZATION_CASES).select(
        "line", words("line"), first_word("line"), last_word("line")
    )
    expected = [
        (line, text.split(), text.split() or [None])
        for line, text in TOKENIZATION_CASES.items()
    ]
    assert_rows_equal(
        actual,
        [(line, tokens, padded[0], padded[-1]) for line, tokens, padded in expected],
    )


def test_words_ignores_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert make_lines_df(spark, ["TITLE é"]).select(words("line")).first()[0] == [
            "title"
        ]
    finally:
        locale.setDefault(original_locale)


def test_unicode_word_counts_use_nfc_normalization(spark):
    lines = ["Brén bre\u0301n BRE\u0301N", "ﬁn STRAßE so\u00adft ΟΔΟΣ. 𐐀x_y"]
    # Under NFC, "=" and "<" compose with the following mark, while U+2ADC decomposes into a symbol and a mark.
    lines += ["a=\u0338b <\u0338c", "\u2adc"]
    expected = Counter(
        "".join(chars)
        for line in lines
        for in_word, chars in groupby(
            unicodedata.normalize("NFC", line.lower()),
            lambda c: unicodedata.category(c)[0] in "LM",
        )
        if in_word
    )
    assert expected["brén"] == 3
    assert_rows_equal(
        count_unicode_words(make_lines_df(spark, [*lines, None])),
        list(expected.items()),
    )


def test_numbers_are_parsed_strictly(spark):
    cases = [
        (" +007 ", 7, 7.0),
        ("-2147483648", -(2**31), -(2.0**31)),
        ("2147483648", None, 2.0**31),
        ("1.5E-1", None, 0.15),
        ("NaN", None, NAN),
        ("-Infinity", None, -INF),
    ]
    invalid_inputs = ["", "nan", "inf", "1d", "0x1p3", "\t1", "1\u2028", "\u0663", None]
    cases += [(text, None, None) for text in invalid_inputs]
    df = make_lines_df(spark, [case[0] for case in cases])
    assert_rows_equal(
        df.select("line", parse_int(df.line), parse_double(df.line)), cases
    )


def test_utc_date_rolls_over_at_utc_midnight(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        make_timestamp(1, 23),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "instant timestamp")
    assert_rows_equal(
        df.select(utc_date("instant")), [(date(1969, 12, 31),), (date(2024, 3, 1),)]
    )


def test_stable_mean_is_exact_for_constant_column(spark):
    df = spark.range(0, 5_000_000, numPartitions=2).withColumn("lat", lit(50.6))
    stable_avg, builtin_avg = df.agg(stable_mean("lat"), avg("lat")).first()
    assert stable_avg == 50.6 != builtin_avg
