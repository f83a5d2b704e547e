"""Find candidate credentials in text and extract the features used to classify them."""

import math
import re
from collections import Counter
from itertools import pairwise

# Size of the context window on each side of a candidate.
CONTEXT_CHARS = 48

# Keywords that indicate a credential, and keywords that indicate a harmless random-looking value.
SECRET_WORDS = frozenset(
    "apikey auth authorization bearer credential credentials key pass passphrase passwd password "
    "private pwd secret token".split()
)
NON_SECRET_WORDS = frozenset(
    "build card checksum commit digest etag example fingerprint hash id integrity md order public "
    "revision sample serial sha uuid version".split()
)

# Words commonly found in identifiers and placeholders.
DICTIONARY = (
    SECRET_WORDS
    | NON_SECRET_WORDS
    | frozenset(
        "access account admin api app base cache change class client config context create data "
        "default dummy env environ error event factory fake field file get handler here host http "
        "index input insert item list load local manager message model name none null number object "
        "options output path placeholder provider read redacted replace request required response "
        "result server service session set settings store string test text the this time todo type "
        "update user value with write your".split()
    )
)

# Credentials are usually fake in sample paths and usually real in config paths.
_SAMPLE_PATH = re.compile(
    r"test|example|sample|fixture|mock|docs?/|\.md$|lock|\.sum$", re.I
)
_CONFIG_PATH = re.compile(
    r"\.env|conf|settings|secret|credential|deploy|\.ya?ml$|\.ini$", re.I
)

# Documented prefixes of some providers' API keys, JWTs and PEM private keys.
_KNOWN_SECRET_PREFIX = re.compile(
    r"A[KS]IA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_]|eyJ|-----B"
)

_PRIVATE_KEY = re.compile(
    r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END [A-Z ]{0,31}-----)"
)
_URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")
_ASSIGNED_VALUE = re.compile(
    r"""[:=][ \t]*+(?:"([^\s"]{6,}+)"|'([^\s']{6,}+)'|([^\s"'=:,;]{6,}+=*+))"""
)
_LONG_TOKEN = re.compile(
    r"(?<![\w+/-])(eyJ[\w-]++\.[\w-]++\.[\w-]++|[\w+/-]{16,}+={0,2})", re.ASCII
)
_PLAIN_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_CHARACTER_CLASSES = "aA0_"

FEATURE_NAMES = (
    "log_length",
    "entropy",
    "hex_share",
    "vowel_share",
    *(
        f"transitions_{first}{second}"
        for first in _CHARACTER_CLASSES
        for second in _CHARACTER_CLASSES
    ),
    "step_share",
    "dictionary_coverage",
    "issued_prefix",
    "brackets",
    "sample_path",
    "config_path",
    "secret_word_before",
    "harmless_word_before",
    "secret_word_last",
    "secret_word_after",
    "assigned",
    "quoted",
    "in_url",
)


def find_candidates(text: str) -> list[tuple[int, int]]:
    """Return the sorted ``(start, end)`` spans of all candidates. Spans may overlap.

    Candidates are private keys, passwords in URLs, values assigned to a credential-like name, and
    long runs of token characters that aren't a plain word. Matching takes linear time.
    """
    spans = {
        token.span()
        for token in _LONG_TOKEN.finditer(text)
        if not _PLAIN_WORD.fullmatch(token[0])
    }
    for pattern in (_PRIVATE_KEY, _URL_PASSWORD):
        spans.update(match.span(1) for match in pattern.finditer(text))
    for match in _ASSIGNED_VALUE.finditer(text):
        before = text[max(0, match.start() - CONTEXT_CHARS) : match.start()]
        if SECRET_WORDS.intersection(_split_identifiers(before)[-2:]):
            spans.add(match.span(match.lastindex))
    return sorted(spans)


def features(value: str, before: str, after: str, path: str) -> list[float]:
    """Compute features from a candidate, its context and its path, in ``FEATURE_NAMES`` order."""
    before = before[-CONTEXT_CHARS:].rpartition("\n")[2]
    after = after[:CONTEXT_CHARS].partition("\n")[0]
    length = max(len(value), 1)
    char_counts = Counter(value)
    transitions = Counter(pairwise(map(_character_class, value)))
    preceding_words = _split_identifiers(before)[::-1]
    secret_score, non_secret_score = (
        _keyword_proximity(preceding_words, keywords)
        for keywords in (SECRET_WORDS, NON_SECRET_WORDS)
    )
    feature_values = [
        math.log2(length),
        sum(
            count / length * math.log2(length / count) for count in char_counts.values()
        ),
        sum(char_counts[digit] for digit in "0123456789abcdefABCDEF") / length,
        sum(char_counts[vowel] for vowel in "aeiouAEIOU") / length,
        *(
            transitions[first, second] / length
            for first in _CHARACTER_CLASSES
            for second in _CHARACTER_CLASSES
        ),
        sum(abs(ord(first) - ord(second)) <= 1 for first, second in pairwise(value))
        / length,
        sum(len(part) for part in _split_identifiers(value) if part in DICTIONARY)
        / length,
        bool(_KNOWN_SECRET_PREFIX.match(value)),
        any(char_counts[bracket] for bracket in "<{[("),
        bool(_SAMPLE_PATH.search(path)),
        bool(_CONFIG_PATH.search(path)),
        secret_score,
        non_secret_score,
        secret_score > non_secret_score,
        _keyword_proximity(_split_identifiers(after), SECRET_WORDS),
        before.rstrip(" \t\"'").endswith((":", "=")),
        before.endswith(("'", '"')),
        "://" in before and after.startswith("@"),
    ]
    return list(map(float, feature_values))


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else "_"


def _split_identifiers(text: str) -> list[str]:
    """Split prose and ``snake_case`` or ``camelCase`` identifiers into lowercase words."""
    return [part.lower() for part in _NAME_PART.findall(text)]


def _keyword_proximity(words: list[str], keywords: frozenset[str]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords),
        0.0,
    )
