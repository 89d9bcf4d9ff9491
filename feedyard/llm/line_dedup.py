"""Dropping lines that many documents repeat, such as menus, notices and page furniture.

Most lines of a corpus occur once, so most never need to move.  Two Bloom filters are built over
the hashes of all lines, one for lines seen once and one for lines seen twice.  Only a line the
second filter suspects is shuffled, and exact counts then decide.

The filters have a fixed size.  A corpus with more lines than they were made for only raises
false suspicions: more lines are shuffled and counted, and the result stays the same.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.staging import stage

BLANKS = " \t\n\x0b\f\r"
_SEGMENT = 1 << 16  # bytes of a filter that travel together
_SEEN = "segment int, once_at binary, once binary, twice_at binary, twice binary"


def line_key(line: Column) -> Column:
    """What makes two lines equal: the text between its outer blanks, with A-Z in lower case."""
    return F.btrim(F.translate(line, string.ascii_uppercase, string.ascii_lowercase), F.lit(BLANKS))


def _digest(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("line"), key).alias("b"))


def _long_keys(text: Column, min_chars: int) -> Column:
    """Digests of the distinct keys of a text that are long enough to be judged."""
    keys = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), line_key)
    return F.array_distinct(F.transform(F.filter(keys, lambda k: F.length(k) >= min_chars), _digest))


class SeenTwice:
    """A pair of Bloom filters with two probes a hash: what was seen, and what was seen again."""

    def __init__(self, n_bytes: int):
        self.once, self.twice = np.zeros(n_bytes, np.uint8), np.zeros(n_bytes, np.uint8)

    @staticmethod
    def _places(hashes: np.ndarray, n_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in (hashes & 0xFFFFFFFF, hashes >> np.uint64(32)):
            place = part % np.uint64(n_bytes * 8)
            yield (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    @classmethod
    def holds(cls, bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([bits[at] & bit != 0 for at, bit in cls._places(hashes, len(bits))])

    def add(self, hashes: np.ndarray) -> None:
        distinct, n = np.unique(hashes, return_counts=True)
        again = distinct[(n > 1) | self.holds(self.once, distinct)]
        for bits, new in ((self.once, distinct), (self.twice, again)):
            for at, bit in self._places(new, len(bits)):
                np.bitwise_or.at(bits, at, bit)

    def merge(self, once: np.ndarray, twice: np.ndarray) -> None:
        self.twice |= twice | (self.once & once)
        self.once |= once


def _packed(bits: np.ndarray) -> tuple[bytes, bytes]:
    at = np.flatnonzero(bits)
    return at.astype(np.uint16).tobytes(), bits[at].tobytes()


def _unpacked(at: bytes, values: bytes) -> np.ndarray:
    bits = np.zeros(_SEGMENT, np.uint8)
    bits[np.frombuffer(at, np.uint16)] = np.frombuffer(values, np.uint8)
    return bits


def seen_twice_filter(hashes: DataFrame, n_bytes: int) -> np.ndarray:
    """A Bloom filter of the values that ``hashes`` (one array column) holds at least twice.

    Each task fills filters of its own and sends the set bytes of each segment; a segment's
    parts are merged one by one.  The driver receives ``n_bytes`` at most.
    """
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = SeenTwice(n_bytes)
        for batch in batches:
            lines = [h for h in batch.iloc[:, 0] if len(h)]
            if lines:
                seen.add(np.concatenate(lines).astype(np.int64).view(np.uint64))
        for segment in range(n_bytes // _SEGMENT):
            part = slice(segment * _SEGMENT, (segment + 1) * _SEGMENT)
            if seen.once[part].any():
                yield pd.DataFrame([(segment, *_packed(seen.once[part]), *_packed(seen.twice[part]))])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, seen = None, SeenTwice(_SEGMENT)
        for batch in batches:
            for segment, once_at, once, twice_at, twice in batch.itertuples(index=False):
                if segment != current:
                    if current is not None:
                        yield pd.DataFrame([(current, *_packed(seen.twice))])
                    current, seen = segment, SeenTwice(_SEGMENT)
                seen.merge(_unpacked(once_at, once), _unpacked(twice_at, twice))
        if current is not None:
            yield pd.DataFrame([(current, *_packed(seen.twice))])

    merged = (hashes.mapInPandas(fill, _SEEN).repartition("segment").sortWithinPartitions("segment")
              .mapInPandas(merge, "segment int, at binary, bits binary"))
    found = np.zeros(n_bytes, np.uint8)
    for segment, at, bits in merged.collect():
        found[segment * _SEGMENT:(segment + 1) * _SEGMENT] = _unpacked(at, bits)
    return found


def drop_repeated_lines(docs: DataFrame, *, text: str = "text", identity: str = "doc_id",
                        min_chars: int = 40, min_docs: int = 5, filter_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` without lines whose key fills ``min_chars`` and occurs in ``min_docs`` documents.

    Only the document with the largest id keeps such lines, all of its copies.  Two columns are
    added, replacing any of the same name: ``n_lines`` before dropping and ``n_dropped``.

    A null or empty text is one empty line and stays as it is; a text that loses every line
    becomes empty.  Each row counts as a document, rows with a null id as the smallest.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(identity).alias("id"), _long_keys(F.col(text), min_chars).alias("keys"))
    suspects_of = spark.sparkContext.broadcast(seen_twice_filter(keyed.select("keys.a"), filter_bytes))

    def suspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), [len(a) for a in batch["a"]])
            if len(rows):
                a, b = (np.concatenate(list(batch[c])).astype(np.int64) for c in ("a", "b"))
                keep = SeenTwice.holds(suspects_of.value, a.view(np.uint64))
                yield pd.DataFrame({"id": batch["id"].array[rows[keep]], "a": a[keep], "b": b[keep]})

    id_type = keyed.schema["id"].dataType.simpleString()
    suspects = stage(keyed.where(F.size("keys") > 0).select("id", "keys.a", "keys.b")
                     .mapInPandas(suspect, f"id {id_type}, a bigint, b bigint"), "suspected-lines")
    repeated = stage(suspects.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
                     .where(F.col("n") >= min_docs).drop("n"), "repeated-lines")
    losses = (suspects.join(repeated, ["a", "b"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
              .groupBy("id").agg(F.collect_set(F.struct("a", "b")).alias("__lost")))
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("__lost"), _digest(line_key(line))))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return (docs.select(columns).join(losses.withColumnRenamed("id", "__id"),
                                      F.col(identity).eqNullSafe(F.col("__id")), "left")
            .withColumn("__kept", F.when(F.col("__lost").isNotNull(), kept))
            .select(*[F.when(F.col("__kept").isNull(), F.col(c)).otherwise(F.array_join("__kept", "\n"))
                      .alias(c) if c == text else F.col(c) for c in columns],
                    F.size(lines).cast("long").alias("n_lines"),
                    F.when(F.col("__kept").isNull(), 0).otherwise(F.size(lines) - F.size("__kept"))
                    .cast("long").alias("n_dropped")))
