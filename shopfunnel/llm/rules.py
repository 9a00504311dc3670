"""Rule statistics of whole texts: length, symbols, repeated lines, repeated word windows and words said twice in a row."""

from __future__ import annotations

import operator

import numpy as np

WINDOW = 8
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a ``window``-word passage that the text holds at least twice."""
    places = len(words) - window + 1
    if places < 2:
        return 0
    ids: dict[bytes, int] = {}
    passage = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words):
        return 0
    span = 1
    while span < window:  # number the passages of twice the length, exactly
        step = min(span, window - span)
        pairs = passage[: len(passage) - step] * (len(words) + 1) + passage[step:]
        passage = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
        span += step
    again = np.bincount(passage)[passage] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:places] += again
    edges[window:] -= again
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, int]:
    """``STATISTICS`` of one text; null and empty texts have zeros."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(operator.eq, words, words[1:])),
    )
