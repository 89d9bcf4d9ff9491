"""Hashed character n-grams of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

_CHUNK_CHARS = 1 << 19
_MIX = np.uint32(0x9E3779B1)  # 2**32 divided by the golden ratio: spreads close values apart


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _pieces(texts: Iterable[str | None], overlap: int) -> Iterator[list[tuple[int, str]]]:
    """Groups of (row, piece) of bounded size; a long text is cut into overlapping pieces."""
    group, size = [], 0
    for row, text in enumerate(texts):
        lowered = f" {text.lower()} " if text else ""
        for start in range(0, len(lowered), _CHUNK_CHARS):
            piece = lowered[start:start + _CHUNK_CHARS + overlap]
            if group and size + len(piece) > _CHUNK_CHARS:
                yield group
                group, size = [], 0
            group.append((row, piece))
            size += len(piece)
    if group:
        yield group


def hashed_grams(texts: Iterable[str | None], orders: tuple[int, ...], bits: int
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays (row of the text, bucket of an n-gram) that together hold every n-gram.

    Letters are lower-cased and any run of other characters is one space.  A null text or one
    without letters has no n-grams.
    """
    for group in _pieces(texts, max(orders) - 1):
        codes = np.frombuffer("".join(p for _, p in group).encode("utf-32-le", "surrogatepass"),
                              np.uint32)
        rows = np.repeat(np.array([r for r, _ in group], np.int32), [len(p) for _, p in group])
        letter = _letters()[codes]
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        keep[:-1] |= letter[1:] & (rows[:-1] != np.roll(rows, 1)[:-1])
        codes, rows = np.where(letter, codes, np.uint32(32))[keep], rows[keep]
        mixed = np.zeros(len(codes), np.uint32)
        for k in range(min(max(orders), len(codes))):  # a longer n-gram's hash goes on from a shorter one's
            n = len(codes) - k
            mixed = (mixed[:n] ^ codes[k:]) * _MIX
            mixed ^= mixed >> np.uint32(15)
            if k + 1 in orders:
                whole = rows[:n] == rows[k:]
                yield rows[:n][whole], ((mixed * _MIX) >> np.uint32(32 - bits))[whole]
