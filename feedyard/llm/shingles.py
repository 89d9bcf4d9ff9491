"""Hashed words and runs of words, computed in numpy, and groups of rows inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio: spreads close values apart
_BASE = 0x5851F42D4C957F2D  # odd, so that it has an inverse
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_ROWS = 50_000  # rows that leave a Python worker together


@lru_cache(maxsize=2)
def _power_table(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, max(16, n.bit_length()))[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each span of values, the same wherever the span stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    shifted = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 2**64), len(values) + 1)[starts]
    shifted = (shifted ^ (shifted >> np.uint64(32)) ^ (ends - starts).astype(np.uint64)) * np.uint64(_BASE)
    return shifted ^ (shifted >> np.uint64(29))


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text; words stand between blanks."""
    data = np.frombuffer(text or b"", np.uint8)
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return span_hashes(data, edges[::2], edges[1::2])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words; a shorter text is one run."""
    length = min(length, len(words))
    n = len(words) - length + 1 if length else 0
    mixed = np.full(n, length, np.uint64)
    for k in range(length):
        mixed = (mixed ^ words[k:k + n]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def grouped(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each whole group of rows that come sorted by ``by``, one group at a time."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if batch.empty:
            continue
        ids = batch[by].to_numpy()
        starts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]).any(axis=1)))
        columns = {c: batch[c].to_numpy() for c in batch}
        for start, end in zip(starts[:-1], starts[1:]):
            yield {c: values[start:end] for c, values in columns.items()}
        rest = batch.iloc[starts[-1]:]
    if rest is not None:
        yield {c: rest[c].to_numpy() for c in rest}


def joined(parts: Iterable[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """The rows of many small tables, each given by its columns, in tables of some size."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(next(iter(part.values())))
        if rows >= _ROWS:
            yield pd.DataFrame({c: np.concatenate([p[c] for p in held]) for c in part})
            held, rows = [], 0
    if held:
        yield pd.DataFrame({c: np.concatenate([p[c] for p in held]) for c in held[0]})
