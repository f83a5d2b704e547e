"""Separate a message's original text from its quoted text."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import xxhash

_QUOTE_MARKERS = re.compile(r"(?:[ \t]*+>)*+")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|écrit|escribió)\b", re.IGNORECASE
)
_DIVIDER = re.compile(
    r"\s*+-{2,}+ ?(?:original|forwarded) message ?-{2,}+\s*+", re.IGNORECASE
)
_HEADER = re.compile(r"\s*+(?:from|sent|date|to|cc|subject):", re.IGNORECASE)
_PASSAGE_END = re.compile(r"[.!?]\s|[。！？]|\n\n")
_WORD = re.compile(r"\w+")


def split_quotes(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return a message's unquoted text and all its distinct passages as ``(hash, level, letters)``.

    Level 0 is unquoted text. Each passage is one sentence. Its hash ignores case, punctuation and
    line breaks, so a quote still matches after being rewrapped or trimmed to a few sentences.
    """
    lines = _drop_attribution_lines(list(_iter_lines_with_quote_level(text)))
    unquoted_blocks, passages = [], set()
    for level, block in groupby(lines, itemgetter(0)):
        block_lines = [line for _, line in block]
        if level == 0:
            unquoted_blocks.append("\n".join(block_lines).strip("\n"))
        for sentence in _PASSAGE_END.split("\n".join(map(str.strip, block_lines))):
            if normalized := "".join(
                _WORD.findall(unicodedata.normalize("NFKC", sentence).casefold())
            ):
                passages.add(
                    (
                        xxhash.xxh3_64_intdigest(normalized) - (1 << 63),
                        level,
                        len(normalized),
                    )
                )
    return "\n\n".join(filter(str.strip, unquoted_blocks)), sorted(passages)


def _iter_lines_with_quote_level(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(level, line)``, counting ``>`` markers and enclosing "Original Message" dividers."""
    divider_depths: list[int] = []
    in_headers = False
    for line in re.split(r"\r\n?|\n", text):
        markers = _QUOTE_MARKERS.match(line)[0]
        marker_depth = markers.count(">")
        line = line[len(markers) :]
        while divider_depths and marker_depth < divider_depths[-1] and line.strip():
            divider_depths.pop()
        if _DIVIDER.fullmatch(line):
            divider_depths.append(marker_depth)
            in_headers = True
        elif not (in_headers and _HEADER.match(line)):
            in_headers = False
            yield marker_depth + len(divider_depths), line


def _drop_attribution_lines(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Drop lines such as "On Monday, Kim wrote:" that introduce a deeper quote level."""
    filtered_lines, next_level = [], 0
    for level, line in reversed(lines):
        if not (
            next_level > level
            and line.rstrip().endswith(":")
            and _ATTRIBUTION.search(line)
        ):
            filtered_lines.append((level, line))
        if line.strip():
            next_level = level
    return filtered_lines[::-1]
