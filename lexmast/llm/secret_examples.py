"""Synthetic labelled examples for bootstrapping a secret detector without reviewed findings.

Every credential is randomly generated to match a publicly documented token format. The negative
examples are common false positives.
"""

import string
import uuid
from collections.abc import Iterator, Sequence
from random import Random

from lexmast.llm.char_cnn import Snippet

_BASE62 = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Token formats: the prefix, then the alphabet, minimum length and maximum length of the suffix.
_SECRET_FORMATS = [
    ("ghp_", _BASE62, 36, 36),
    ("glpat-", _BASE62 + "_-", 20, 20),
    ("xoxb-", _BASE62 + "-", 30, 50),
    ("sk_live_", _BASE62, 24, 34),
    ("sk-", _BASE62, 32, 48),
    ("AIza", _BASE62 + "_-", 35, 35),
    ("ASIA", string.ascii_uppercase + string.digits, 16, 16),
    ("eyJ", _BASE62 + "_-.", 60, 120),
    ("", _BASE62, 20, 64),
    ("", _BASE62 + "+/", 32, 88),
]

# Context templates for credentials and for non-secret identifiers.
_CREDENTIAL_TEMPLATES = [
    "Authorization: Bearer {}",
    "X-Auth-Key: {}",
    "pwd={}",
    "PASSPHRASE = '{}'",
    'access_key = "{}"',
    '"credential": "{}",',
    "private key {}",
    "--password {}",
    "the password is {}",
    "postgres://admin:{}@db",
]
_IDENTIFIER_TEMPLATES = [
    "commit {}",
    "sha256: {}",
    'checksum = "{}"',
    "request id {}",
    '"etag": "{}",',
    "order number {}",
    "revision={}",
]
_NEUTRAL_TEMPLATES = [
    "{}",
    "{}",
    "{}",
    "{}.",
    "{},",
    "({})",
    '"{}"',
    "name = {}",
    "| {} |",
    "\n{}\n",
]

_WORDS = (
    "account admin backup build cache client config data default device event example export file "
    "handler home image index item local main manager message model module network order page "
    "parser project release report request result server service session source static store "
    "string system table test update user value version widget window"
).split()


def generate_examples(
    contexts: Sequence[str], n: int, seed: int = 0
) -> Iterator[tuple[Snippet, bool]]:
    """Yield ``n`` ``(snippet, is_secret)`` pairs with surrounding text drawn from ``contexts``."""
    rng = Random(seed)
    contexts = [*contexts, "", " ".join(_WORDS)]
    context_words = [
        word
        for text in contexts
        for word in text.lower().split()
        if _is_ascii_alpha(word)
    ]
    for _ in range(n):
        is_secret = rng.random() < 0.45
        if rng.random() < 0.3:
            templates = _CREDENTIAL_TEMPLATES if is_secret else _IDENTIFIER_TEMPLATES
            value = _random_ambiguous_value(rng)
        elif is_secret:
            prefix, *suffix_spec = rng.choice(_SECRET_FORMATS)
            templates = _CREDENTIAL_TEMPLATES + _NEUTRAL_TEMPLATES
            value = prefix + _random_string(rng, *suffix_spec)
        else:
            templates = _IDENTIFIER_TEMPLATES + _NEUTRAL_TEMPLATES
            value = _random_benign_value(rng, rng.choice([_WORDS, context_words]))
        opening, closing = rng.choice(templates).split("{}")
        before, after = rng.choices(contexts, k=2)
        before = f"{before} {opening}".lstrip()
        after = f"{closing} {after}".rstrip()
        yield Snippet(before, value, after), is_secret


def _is_ascii_alpha(word: str) -> bool:
    return word.isascii() and word.isalpha()


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_ambiguous_value(rng: Random) -> str:
    """Generate a value that can only be classified from its context."""
    alphabet = rng.choice([_HEX, _HEX.upper(), string.ascii_lowercase + string.digits])
    spec = (alphabet, 12, 44) if rng.random() < 0.8 else (_BASE62, 12, 18)
    return _random_string(rng, *spec)


def _random_benign_value(rng: Random, vocabulary: Sequence[str]) -> str:
    words = rng.choices(vocabulary, k=rng.randint(2, 6))
    number = rng.randrange(10 ** rng.randint(1, 4))
    digits = _random_string(rng, string.digits, 12, 19)
    pascal_case = "".join(word.title() for word in words)
    return rng.choice(
        [
            pascal_case,
            f"{words[-1]}{pascal_case}",
            f"{pascal_case}{number}",
            f"{words[0]}{number}{pascal_case}",
            f"{rng.choice('_-./').join(words)}{rng.choice(['', '.', '_', '-'])}{number}",
            f"{rng.choice('_-.').join(words)}{number}".upper(),
            f"{'/'.join(words)}/v{number}/{words[0].title()}.html",
            f"{words[0]}{number}.{words[1]}.com",
            f"{words[0]}-{number}.{digits[:2]}.{digits[2]}-x86_64.tar.gz",
            f"20{digits[:2]}-{digits[2:4]}-{digits[4:6]}T{digits[6:8]}",
            rng.choice("-./").join(
                digits[start : start + 3] for start in range(0, 12, 3)
            ),
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
            digits,
        ]
    )
