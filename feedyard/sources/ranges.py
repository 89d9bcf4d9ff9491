"""Key ranges that hold equal numbers of rows, to read a table in parallel whatever gaps its keys have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each pass over the keys divides the ranges that are still open into 2 ** 12 parts.
PASS_BITS = 12


def _part(key: str, bits: int):
    """The part of the number line that a key lies in; parts are ``2 ** bits`` wide and in key order."""
    return F.shiftright(F.col(key), bits) if bits else F.col(key)


def balanced_ranges(rows: DataFrame, key: str, n: int) -> list[tuple[int, int]]:
    """The first and last key of ``n`` consecutive ranges whose row counts differ by at most one.

    ``key`` holds unique whole numbers.  Larger ranges come first.  With fewer than ``n`` rows there is a
    range for each row, and none for an empty table.

    The keys at the range borders are found by counting: each pass counts the rows in equal parts of the
    number line and goes on within the parts that hold a border.  Only the key column is read, nothing is
    sorted, and the driver sees at most ``2 * n * 2 ** 12`` counts a pass.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    keys = rows.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias(key))
    low, high, total = keys.agg(F.min(key), F.max(key), F.count("*")).first()
    n = min(n, total)
    if not n:
        return []
    size, larger = divmod(total, n)
    starts = [i * size + min(i, larger) for i in range(n + 1)]
    wanted = {position for start in starts for position in (start - 1, start) if 0 <= position < total}

    bits = next(b for b in range(0, 64, PASS_BITS) if (high >> b) - (low >> b) < 2 ** PASS_BITS)
    inside = {position: (None, 0) for position in wanted}  # the part with that row, and the rows before it
    rest = keys
    while True:
        counts: dict[int | None, list] = {}
        for part, count in sorted(map(tuple, rest.groupBy(_part(key, bits).alias("part")).count().collect())):
            counts.setdefault(None if rest is keys else part >> PASS_BITS, []).append((part, count))
        for position, (parent, before) in inside.items():
            for part, count in counts[parent]:
                if position < before + count:
                    inside[position] = (part, before)
                    break
                before += count
        if not bits:
            break
        rest = keys.where(_part(key, bits).isin(sorted({part for part, _ in inside.values()})))
        bits -= PASS_BITS
    return [(inside[first][0], inside[following - 1][0]) for first, following in zip(starts, starts[1:])]


def range_predicates(column: str, ranges: list[tuple[int, int]]) -> list[str]:
    """One SQL condition for each range; ``column`` is the key's name, quoted as its database asks."""
    return [f"{column} BETWEEN {first} AND {last}" for first, last in ranges]
