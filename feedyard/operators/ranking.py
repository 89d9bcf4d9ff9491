"""Sorts, top-k and winners per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """All rows holding their group's largest non-NULL ``measure``; ties are kept.

    A NULL group key forms its own group.  The rank filter is planned with a
    per-partition group limit before the shuffle, so each group reaches its
    final task already cut down to its leaders.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc_nulls_last())
    return (df.where(F.col(measure).isNotNull())
              .withColumn("_rank", F.rank().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a distributed top-k."""
    return df.orderBy(*order).limit(k)


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position",
             start: int = 1) -> DataFrame:
    """Numbers the rows of a small, bounded result in ``order`` from ``start``."""
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)))


def slice_rows(df: DataFrame, order: Sequence[Column], offset: int, n: int,
               name: str = "position") -> DataFrame:
    """Rows at positions ``offset .. offset+n-1`` (from 0) in ``order``, numbered.

    Each task keeps only its first ``offset + n`` rows before they are merged,
    which suits small offsets; :func:`slice_by_key` suits any.
    """
    part = df.orderBy(*order).offset(offset).limit(n)
    return numbered(part, order, name, start=offset).withColumn(name, F.col(name).cast("bigint"))


def slice_by_key(df: DataFrame, key: str, offset: int, n: int, name: str = "position",
                 parts: int = 1024) -> DataFrame:
    """Rows at positions ``offset .. offset+n-1`` in ascending order of a unique whole ``key``.

    The key range is cut into ``parts`` equal steps and the rows in each are counted.  The steps
    that hold the slice are cut again until they hold little else, and only their rows are
    numbered.  Each round brings at most ``parts`` counts to the driver.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    below, inside = 0, None
    while low is not None:
        step = max(1, -(-(high - low + 1) // parts))
        part = F.expr(f"cast((cast(`{key}` as decimal(38,0)) - {low}) div {step} as int)")
        counts = sorted(tuple(r) for r in df.where(F.col(key).between(low, high))
                        .groupBy(part.alias("part")).count().collect())
        held, start = [], below
        for i, count in counts:
            if start < offset + n and start + count > offset:
                held = held or [(i, start)]
                last, inside = i, start + count - held[0][1]
            start += count
        if not held:
            return numbered(df.limit(0), [F.col(key)], name).withColumn(name, F.lit(0).cast("bigint"))
        (first, below), high = held[0], min(high, low + (last + 1) * step - 1)
        narrowed, low = first > 0 or last < counts[-1][0], low + first * step
        if step == 1 or inside <= 2 * n or not narrowed:
            break
    rows = df.limit(0) if low is None else df.where(F.col(key).between(low, high))
    found = numbered(rows.orderBy(key).limit(offset + n - below), [F.col(key)], name, start=below)
    return found.where(F.col(name) >= offset).withColumn(name, F.col(name).cast("bigint"))


def join_to_group_max(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows that hold their group's maximum, found by joining the maxima back.

    Same rows as :func:`top_per_group`; the join is NULL-safe on the group keys
    so a NULL group keeps its winners.  It costs an aggregation and a join where
    the window needs one shuffle, and serves callers that want the join form.
    """
    maxima = df.groupBy(*keys).agg(F.max(measure).alias("_max"))
    cond = [df[k].eqNullSafe(maxima[k]) for k in keys] + [df[measure] == maxima["_max"]]
    return df.join(maxima, cond, "left_semi")
