"""Bounded samples of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1_000_000


def bounded_sample(rows: DataFrame, identity: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of ``rows``, or all if there are no more, chosen by a hash of their id."""
    share = max_rows / max(1, rows.count())
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), identity), F.lit(_PARTS)) < share * _PARTS)
