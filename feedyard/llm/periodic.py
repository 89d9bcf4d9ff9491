"""Runs of words that repeat with a period, such as a sentence or a table row pasted many times.

In a run of period q, whatever a window of words singles out it singles out again q words later.
For periods between two powers of two, every window picks the block of words with the smallest hash in
it, its minimizer.  Blocks are longer than the period, so the next equal one stands exactly one
period on.  Such a pair of equal minimizers seeds a run, which is then extended word by word.
Periods too short for a scale of their own are found by comparing each word with those just after it.

Every run is found: a stretch of four periods always holds two such neighbouring minimizers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedyard.llm.words import join_words, slices, split_words

LEAST_WORDS = 6
LEAST_PERIODS = 4
_SHORT_SCALE = 3  # periods up to 2**3 are compared directly
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio: spreads close values apart


def _mixed(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    both = (values * _MIX) ^ others
    both = (both ^ (both >> np.uint64(31))) * _MIX
    return both ^ (both >> np.uint64(29))


def _over_windows(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest value in each window of ``width``, by windows of twice the size each time."""
    seen = 1
    while seen < width:
        step = min(seen, width - seen)
        values, seen = pick(values[:-step], values[step:]), seen + step
    return values


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """The places whose hash is the smallest of some window of ``width`` places, ties included."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    least = np.pad(_over_windows(np.minimum, hashes, width), width - 1)
    return np.flatnonzero(_over_windows(np.maximum, least, width) == hashes)


def _agreement(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The largest stretch around ``at`` whose words equal those one period later."""
    ends = []
    for direction in (1, -1):
        edge, step = (at, 64) if direction > 0 else (at - 1, 64)
        while True:
            low, high = (edge, min(edge + step, len(words) - period)) if direction > 0 else (max(edge - step + 1, 0), edge + 1)
            differ = np.flatnonzero(words[low:high] != words[low + period:high + period])
            if len(differ):
                ends.append(low + (differ[0] if direction > 0 else differ[-1] + 1))
                break
            if high - low < step:
                ends.append(high if direction > 0 else low)
                break
            edge, step = edge + direction * step, step * 2
    return ends[1], ends[0]


def _short_periods(words: np.ndarray) -> list[np.ndarray]:
    found = []
    for period in range(1, min(1 << _SHORT_SCALE, len(words) - 1) + 1):
        equal = np.flatnonzero(words[period:] == words[:-period])
        breaks = np.flatnonzero(np.diff(equal) != 1)
        starts = equal[np.append(0, breaks + 1)] if len(equal) else equal
        ends = equal[np.append(breaks, len(equal) - 1)] + 1 + period if len(equal) else equal
        found.append(np.stack([starts, ends - starts, np.full(len(starts), period)], 1))
    return found


def periodic_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in texts that stand in a row, by start and period.

    Each text is followed by a value found nowhere else; ``sizes`` counts its words and that value.
    A run has its smallest period, fills ``LEAST_WORDS`` and ``LEAST_PERIODS`` periods, and no word next to
    it continues it.
    """
    found = _short_periods(words)
    at, size = np.arange(len(words)), np.repeat(sizes, sizes)
    blocks, length, scale = _mixed(words.astype(np.uint64), np.uint64(0)), 1, _SHORT_SCALE
    while True:
        least_size = LEAST_PERIODS * ((1 << scale) + 1) + 1
        long = size[at] >= least_size
        if not long.any():
            break
        at, blocks = at[long], blocks[long]
        while length < 2 << scale:  # as long as the longest period of this scale
            at, blocks, length = at[:-length], _mixed(blocks[:-length], blocks[length:]), length * 2
        chosen = minimizers(blocks, 1 << scale)
        order = np.argsort(blocks[chosen], kind="stable")
        place, hashes = at[chosen[order]], blocks[chosen[order]]
        period = np.diff(place)
        seeds = np.flatnonzero((hashes[1:] == hashes[:-1]) & (period > 1 << scale) & (period <= 2 << scale))
        known: dict[int, int] = {}  # period -> how far its last run agrees
        for start, step in sorted(zip(place[seeds].tolist(), period[seeds].tolist())):
            if start >= known.get(step, 0):
                first, end = _agreement(words, start, step)
                known[step] = end
                found.append(np.array([[first, end + step - first, step]]))
        scale += 1
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)  # the same stretch by a multiple of its period
    runs = runs[np.append(True, ~again)] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _describe(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    n_texts, sizes = len(offsets) - 1, np.diff(offsets)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    marked = np.insert(codes, offsets[1:], len(codes) + np.arange(n_texts))
    runs = periodic_runs(marked, sizes + 1)
    text = np.searchsorted(offsets[1:] + np.arange(n_texts), runs[:, 0])
    starts = runs[:, 0] - text
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, starts + runs[:, 2], 1)
    np.add.at(edges, starts + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    rows = pa.StructArray.from_arrays(
        [pa.array(c) for c in (starts - offsets[text], runs[:, 1], runs[:, 2])], names=["start", "length", "period"])
    per_text = np.append(0, np.cumsum(np.bincount(text, minlength=n_texts)))
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), rows),
         join_words(words.filter(pa.array(kept)), np.append(0, np.cumsum(kept))[offsets])],
        names=["n_words", "runs", "collapsed"])


def collapsed_runs(text: Column) -> Column:
    """A struct of a text's ``n_words``, its periodic ``runs`` and the ``collapsed`` text.

    A run is a stretch of at least six words and four periods.  ``runs`` holds its ``start`` (a word number
    from 0), ``length`` and ``period`` in words, by start, then period.  ``collapsed`` keeps the first
    period of each run and all words outside, joined by single spaces; a word inside two runs goes if
    either drops it.  A null, empty or blank text has no words and no runs, and becomes empty.
    """
    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_describe(part) for part in slices(texts)])

    return describe(text)
