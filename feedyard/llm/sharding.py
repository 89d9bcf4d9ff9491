"""Shards of near-equal bytes, found by histogram sort.

Every row has a position on a line of 2**62 places.  A histogram sort looks for the
places that cut the line into shards of equal bytes: it counts the exact bytes between
candidate places, keeps the interval each cut must lie in, and probes inside that
interval again until the cut is within tolerance.  Only then do the rows move, once.

The position holds a hash of the text above a hash of the row.  Equal texts are therefore
neighbours and share a shard, unless a cut can only meet its tolerance inside such a group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.staging import stage

POSITION_BITS = 62
PROBE_BITS = 12  # each round cuts an interval into 4,096 probes
_POSITION, _SIZE, _MIX, _BIN = "__position", "__size", "__mix", "__bin"


def stored_bytes(text: Column) -> Column:
    """Bytes a text takes in a shard: its UTF-8 bytes and one separator; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def text_position(text: Column, *identity: Column) -> Column:
    """A place on the line: 31 bits from the text, then 31 bits that tell its copies apart."""
    def bits(*columns: Column) -> Column:
        return F.xxhash64(*columns).bitwiseAND(F.lit(2**31 - 1))

    return F.shiftleft(bits(text), 31).bitwiseOR(bits(F.lit("row"), *identity, text))


def find_cuts(sized: DataFrame, shards: int, tolerance: float = 0.01) -> list[int]:
    """Places that cut ``sized`` (position, size) into ``shards`` ranges of near-equal size.

    A cut is accepted when the bytes below it miss their target by at most ``tolerance`` of a
    shard, or when no place lies closer.  Each round brings at most 4,096 counts a cut to the
    driver, whatever the number of rows.
    """
    position, size = (F.col(c) for c in sized.columns)
    total = sized.agg(F.sum(size)).first()[0] or 0
    targets = {i: total * i / shards for i in range(1, shards)}
    width, cuts = POSITION_BITS, {}
    inside = dict.fromkeys(targets, (0, 0))  # cut -> its interval's index and the bytes below it
    while inside:
        finer = max(0, width - PROBE_BITS)
        intervals = sorted({interval for interval, _ in inside.values()})
        counted = (sized.where(F.shiftright(position, width).isin(intervals))
                   .groupBy(F.shiftright(position, finer).alias("probe"))
                   .agg(F.sum(size).alias("bytes")).collect())
        by_interval: dict[int, list[tuple[int, int]]] = {}
        for probe, n in sorted(tuple(r) for r in counted):
            by_interval.setdefault(probe >> (width - finer), []).append((probe, n))
        still = {}
        for cut, (interval, below) in inside.items():
            for probe, n in by_interval.get(interval, [(interval << (width - finer), 0)]):
                if below + n >= targets[cut]:
                    break
                below += n
            short, over = targets[cut] - below, below + n - targets[cut]
            if min(short, over) <= tolerance * total / shards or finer == 0:
                cuts[cut] = (probe + (over < short)) << finer
            else:
                still[cut] = (probe, below)
        inside, width = still, finer
    return [cuts[i] for i in sorted(cuts)]


def shard_documents(docs: DataFrame, shards: int, *, text: str = "text", identity: str = "doc_id",
                    tolerance: float = 0.01, bin_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its gapless place there from 0.

    Shards differ in bytes by about ``tolerance`` of a shard, or by a text where texts are
    longer than that.  Inside a shard, rows lie in shuffled order.  They are numbered in bins of
    about ``bin_bytes``, so no task holds a whole shard; the one broadcast table has a row a bin.

    Null texts and null ids are rows like any other.  Repeated rows get slots of their own.  An
    empty table gives an empty table.  Columns of ``docs`` called shard or slot are replaced.
    """
    position = text_position(F.col(text), F.col(identity))
    placed = stage(docs.select(position.alias(_POSITION), stored_bytes(F.col(text)).alias(_SIZE)),
                   "shard-positions")
    cuts = find_cuts(placed, shards, tolerance)
    total = placed.agg(F.sum(_SIZE)).first()[0] or 0
    bin_bits = max(0, math.ceil(math.log2(max(1, total / shards / bin_bytes))))

    def located(rows: DataFrame) -> DataFrame:
        passed = F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]),
                          lambda cut: cut <= F.col(_POSITION))
        mix = F.shiftrightunsigned(F.xxhash64(F.col(_POSITION)), 1)
        return (rows.withColumn("shard", F.size(passed) if cuts else F.lit(0))
                .withColumn(_MIX, mix)
                .withColumn(_BIN, F.shiftright(F.col(_MIX), 63 - bin_bits)))

    before = Window.partitionBy("shard").orderBy(_BIN).rowsBetween(Window.unboundedPreceding, -1)
    first_slots = (located(placed).groupBy("shard", _BIN).agg(F.count("*").alias("__rows"))
                   .select("shard", _BIN,
                           F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__first")))
    in_bin = Window.partitionBy("shard", _BIN).orderBy(_MIX, _POSITION)
    return (located(docs.drop("shard", "slot").withColumn(_POSITION, position))
            .withColumn("__place", F.row_number().over(in_bin) - 1)
            .join(F.broadcast(first_slots), ["shard", _BIN])
            .withColumn("slot", F.col("__first") + F.col("__place"))
            .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot"))
