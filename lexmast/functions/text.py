"""Word tokenization and text normalization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_substr,
    reverse,
)
from pyspark.sql.types import StringType

_WORD_PATTERN = "[a-z]+"
_UNICODE_WORD_PATTERN = r"[\p{L}\p{M}]+"

# Letters and < = > are the only ASCII characters that take part in canonical composition.
_NORMALIZATION_CHUNK_PATTERN = r"[a-z<=>\x{80}-\x{10FFFF}]+"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using the full, locale-independent Unicode case mapping.

    Plain ``lower`` depends on the JVM locale, and maps I to a dotless i in a Turkish locale.
    """
    return lower(collate(text, "UNICODE")).cast("string")


def words(text: Column | str) -> Column:
    """Tokenize the lowercased text into maximal runs of a-z, in order; null for null input."""
    return regexp_extract_all(lower_case(text), lit(_WORD_PATTERN), 0)


def first_word(text: Column | str) -> Column:
    """Return the first of ``words(text)``, or null, without tokenizing the whole text."""
    return regexp_substr(lower_case(text), lit(_WORD_PATTERN))


def last_word(text: Column | str) -> Column:
    """Return the last of ``words(text)``, or null, without tokenizing the whole text."""
    return reverse(regexp_substr(reverse(lower_case(text)), lit(_WORD_PATTERN)))


def split_for_normalization(text: Column | str) -> Column:
    """Split text into lowercase chunks that cover all words and can be normalized independently."""
    return regexp_extract_all(lower_case(text), lit(_NORMALIZATION_CHUNK_PATTERN), 0)


def unicode_words(lowercase_text: Column | str) -> Column:
    """Normalize text to NFC and extract the maximal runs of letters and marks in any script."""
    return regexp_extract_all(
        _normalize_nfc(lowercase_text), lit(_UNICODE_WORD_PATTERN), 0
    )


@pandas_udf(StringType())
def _normalize_nfc(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")
