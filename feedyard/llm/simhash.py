"""SimHash fingerprints of documents, and a search for fingerprints that nearly agree.

Every run of five words is a term.  Its 64-bit hash votes on the 64 bits of the fingerprint,
for a bit that is set and against one that is not, once for each time the term occurs.  Texts
that share most terms get fingerprints that differ in few bits.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.staging import stage

BITS = 64
TERM_WORDS = 5
#: Bits 0 and 32: a hash masked with it holds a vote in each half of a long.
_HALVES = 0x100000001


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def term_hashes(text: Column) -> Column:
    """A 64-bit hash for each run of five words; a shorter text is one term, as is an empty one."""
    spaced = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\f\r", " " * 5)
    words = F.array_remove(F.split(spaced, " "), "")

    def terms(word: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(word) - TERM_WORDS, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(TERM_WORDS)]))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), terms)


def fingerprints(texts: DataFrame, text: str) -> DataFrame:
    """One row for each distinct value of the other columns, with its text's ``fingerprint``.

    The other columns identify a text; where they repeat, equal texts count once.  Null and
    empty texts share a fingerprint.  Votes are summed where the text is read, 32 sums holding
    two counters each, so a text of any length leaves its task as one row.
    """
    keys = [c for c in texts.columns if c != text]
    votes = [F.sum(F.shiftrightunsigned("__term", i).bitwiseAND(F.lit(_HALVES))).alias(f"__v{i}")
             for i in range(BITS // 2)]
    counted = (texts.select(*keys, F.explode(term_hashes(F.col(text))).alias("__term"))
               .groupBy(*keys).agg(F.count("*").alias("__terms"), *votes))

    def bit(i: int) -> Column:
        column = F.col(f"__v{i % 32}")
        in_favour = column.bitwiseAND(F.lit(2**32 - 1)) if i < 32 else F.shiftright(column, 32)
        value = 1 << i if i < 63 else -(1 << 63)
        return F.when(in_favour * 2 > F.col("__terms"), F.lit(value)).otherwise(F.lit(0)).cast("long")

    return counted.select(*keys, reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits on which two fingerprints agree: about 0.5 for unrelated texts."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def _block_mask(blocks: tuple[int, ...], n_blocks: int) -> int:
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in blocks)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3,
                      free_blocks: int = 3) -> DataFrame:
    """All pairs (query, fingerprint, distance) that differ in at most ``radius`` bits.

    Both inputs have a bigint column ``fingerprint``; repeats and nulls in them are ignored.
    The 64 bits are cut into ``radius + free_blocks`` blocks.  Differences touch at most
    ``radius`` of them, so a pair agrees on ``free_blocks`` whole blocks.  There is one table for
    each choice of those, keyed by their bits, and a pair is reported by the first that holds it.
    """
    n_blocks = radius + free_blocks
    masks = [_block_mask(chosen, n_blocks) for chosen in combinations(range(n_blocks), free_blocks)]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        distinct = rows.select(F.col("fingerprint").alias(name)).where(f"{name} IS NOT NULL").distinct()
        return distinct.select(name, F.posexplode(F.array(
            *[F.col(name).bitwiseAND(F.lit(m)) for m in masks])).alias("table", "key"))

    differ = F.col("query").bitwiseXOR(F.col("near"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i))
                         for i, m in enumerate(masks)])
    return (tables(queries, "query").join(tables(fingerprints, "near"), ["table", "key"])
            .where((F.bit_count(differ) <= radius) & (first == F.col("table")))
            .select("query", F.col("near").alias("fingerprint"),
                    F.bit_count(differ).alias("distance")))


def following_ids(docs: DataFrame, identity: str) -> DataFrame:
    """Each id with its text's length and the id that follows; the last is followed by the first.

    Ids are dealt out in ranges and paired within each; only the first id of every range meets
    the others.  A null id comes before all others and repeated ids count once.
    """
    lengths = docs.groupBy(F.col(identity).alias("id")).agg(
        F.max(F.coalesce(F.length("text"), F.lit(0))).alias("n_chars"))
    ranges = stage(lengths.repartitionByRange("id").withColumn("range", F.spark_partition_id()),
                   "id-ranges")
    in_range, over_ranges = Window.partitionBy("range").orderBy("id"), Window.orderBy("range")
    firsts = (ranges.groupBy("range")
              .agg(F.min(F.struct("id")).alias("first"))
              .withColumn("following", F.coalesce(
                  F.lead("first").over(over_ranges),
                  F.first("first").over(over_ranges))))
    return (ranges.withColumn("next", F.lead(F.struct("id")).over(in_range))
            .join(F.broadcast(firsts), "range")  # one row for each task that wrote the ranges
            .select("id", "n_chars", F.coalesce("next", "following")["id"].alias("next_id")))
