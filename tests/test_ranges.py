"""Key ranges of equal row counts."""

import random

import pytest

from feedyard.sources.ranges import balanced_ranges, range_predicates

MADE_UP_KEYS = {
    "none": [],
    "one": [5],
    "fewer than ranges": [-(2 ** 63), -1, 0, 7, 2 ** 63 - 1],
    "across a border of parts": list(range(4090, 4200)),
    "crowded, then far apart": [*range(500), *(2 ** 40 + i * 2 ** 35 for i in range(20))],
    "at random": random.Random(3).sample(range(-(2 ** 45), 2 ** 45), 1003),
}


@pytest.mark.parametrize("name", MADE_UP_KEYS)
def test_ranges_hold_equal_numbers_of_rows(spark, name):
    keys = sorted(MADE_UP_KEYS[name])
    rows = spark.createDataFrame([(k,) for k in keys], "ind long")
    ranges = balanced_ranges(rows, "ind", 8)
    held = [[k for k in keys if first <= k <= last] for first, last in ranges]
    assert [k for part in held for k in part] == keys
    assert len(held) == min(8, len(keys))
    sizes = [len(part) for part in held]
    assert sizes == sorted(sizes, reverse=True) and (not sizes or sizes[0] - sizes[-1] <= 1)
    assert all((part[0], part[-1]) == own for part, own in zip(held, ranges))
    assert sum(rows.where(p).count() for p in range_predicates("`ind`", ranges)) == len(keys)
