"""Joining near-duplicate documents: a chosen-path join over their word shingles.

A text is the set of its runs of five words.  A sketch of 64 sampled hashes stands for the set;
two sketches agree on a place as often as the sets overlap.  The join splits all texts on sampled
places of their sketches, so texts that share the value there fall into one bucket, and splits
large buckets again on further samples.  Small buckets are compared pair by pair.  Repeated runs
with other samples find the pairs that one run parts.

What the sketches find only says which texts may belong together.  Inside such a group, every pair
is compared on its whole sets, in blocks, so the links and their numbers are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.components import components
from feedyard.llm.shingles import grouped, joined, run_hashes, word_hashes
from feedyard.llm.staging import stage

SHINGLE_WORDS = 5
PLACES = 64
_FACTORS = np.random.default_rng(5).integers(0, 2**31, PLACES, np.uint32) * np.uint32(2) + np.uint32(1)
_CHUNK = 1 << 10  # shingles hashed together, so that they stay in the processor's cache
_GROWTH = np.uint64(0x9E3779B97F4A7C15)


def _mixed(*parts: np.ndarray | int) -> np.ndarray:
    out = np.uint64(0)
    for part in parts:
        out = (out ^ np.asarray(part).astype(np.uint64)) * _GROWTH
        out = out ^ (out >> np.uint64(31))
    return out


def sketch(shingles: np.ndarray) -> np.ndarray:
    """64 samples of a set, each the greatest of its hashes in one of 64 orders; repeats do not matter."""
    short, greatest = (shingles >> np.uint64(32)).astype(np.uint32), np.zeros(PLACES, np.uint32)
    for start in range(0, len(short), _CHUNK):
        np.maximum(greatest, (_FACTORS[:, None] * short[start:start + _CHUNK]).max(axis=1), out=greatest)
    return greatest


def split_paths(paths: np.ndarray, sketches: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the buckets below its path: (row, longer path).

    A place is sampled with probability 1 / (``similarity`` * 64), alike for all rows of a path, so
    that a pair as similar as that is expected to share one bucket.
    """
    sample = _mixed(paths[:, None], np.arange(PLACES)[None, :]) < np.uint64(2**64 / PLACES / similarity)
    row, place = np.nonzero(sample)
    return row, _mixed(paths[row], place, sketches[row, place]).view(np.int64)


def _clusters(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric relation, the first row it is connected to."""
    root = np.arange(len(linked))
    while True:
        least = np.where(linked, root[None, :], len(root)).min(axis=1)
        lower = np.minimum(root, least)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _agreements(sketches: np.ndarray) -> np.ndarray:
    """In how many places each two sketches agree."""
    alike = np.zeros((len(sketches), len(sketches)), np.uint8)
    step = max(1, (1 << 18) // alike.size)  # places compared together
    for first in range(0, PLACES, step):
        part = sketches[:, first:first + step]
        alike += (part[:, None, :] == part[None, :, :]).sum(axis=2, dtype=np.uint8)
    return alike


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of elements each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    column = (np.cumsum(n > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[shared][order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        here = slice(*np.searchsorted(column, [first, first + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[here], column[here] - first] = 1
        common += holds @ holds.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def _candidate_links(sketches: DataFrame, similarity: float, runs: int, bucket: int, depth: int) -> DataFrame:
    """Links (a, b) between texts whose sketches agree nearly as often as ``similarity`` asks."""
    enough = similarity - 3 * np.sqrt(similarity * (1 - similarity) / PLACES)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.frombuffer(b"".join(batch["sketch"]), np.uint32).reshape(-1, PLACES)
                at, paths = split_paths(batch["path"].to_numpy().view(np.uint64), rows, similarity)
                yield pd.DataFrame({"path": paths, "text_key": batch["text_key"].to_numpy()[at]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for group in grouped(batches, ["path", "low", "high"]):
            keys = group["text_key"]
            rows = np.frombuffer(b"".join(group["sketch"]), np.uint32).reshape(-1, PLACES)
            root = _clusters(_agreements(rows) >= enough * PLACES)
            moved = root != np.arange(len(root))
            if moved.any():
                yield {"a": keys[moved], "b": keys[root[moved]]}

    every_run = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long")))
    rows, links = sketches.withColumn("path", every_run), None
    for level in range(1, depth + 1):
        paths = stage(rows.select("path", "text_key", "sketch")
                      .mapInPandas(split, "path bigint, text_key bigint"), "join-buckets")
        sizes = paths.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        rows = stage(paths.join(sizes, "path").join(sketches, "text_key"), "join-buckets")
        leaves = rows if level == depth else rows.where(F.col("n") <= bucket)
        found = (in_blocks(leaves, "path", bucket).repartition("path", "low", "high")
                 .sortWithinPartitions("path", "low", "high").mapInPandas(lambda rows: joined(compare(rows)), "a bigint, b bigint"))
        links = found if links is None else links.union(found)
        rows = rows.where(F.col("n") > bucket)
        if level < depth and rows.isEmpty():
            break
    return links.distinct()


def in_blocks(rows: DataFrame, group: str, block: int) -> DataFrame:
    """Rows dealt out so that any two rows of a ``group`` of ``n`` meet in some (low, high).

    Groups up to ``block`` stay whole.  Larger ones are cut into blocks by their ``text_key``, and
    each two blocks meet in a task of their own.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("text_key", F.col(group)), blocks).cast("int")
    return (rows.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("other"))


def _exact_links(members: DataFrame, similarity: float, block: int) -> DataFrame:
    """(text_key, links, root) for each text and block pair: its links there and one text it joins."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for group in grouped(batches, ["root", "low", "high"]):
            keys, own = group["text_key"], group["own"]
            sets = [np.unique(run_hashes(word_hashes(t), SHINGLE_WORDS)) for t in group["folded"]]
            sizes = np.array([len(s) for s in sets])
            common = _overlaps(sets)
            linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common)
            if group["low"][0] != group["high"][0]:
                linked &= own[:, None] != own[None, :]  # pairs inside a block are judged there
            np.fill_diagonal(linked, False)
            yield {"text_key": keys, "links": linked.sum(axis=1), "root": keys[_clusters(linked)]}

    return (in_blocks(members, "root", block).repartition("root", "low", "high")
            .sortWithinPartitions("root", "low", "high")
            .mapInPandas(lambda rows: joined(compare(rows)), "text_key bigint, links bigint, root bigint"))


def near_duplicates(docs: DataFrame, *, text: str = "text", identity: str = "doc_id", similarity: float = 0.8,
                    runs: int = 10, bucket: int = 512, depth: int = 4) -> DataFrame:
    """One row (text_key, first_id, class_id, n_links) for each distinct text of ``docs``.

    Two texts are linked if their sets of five-word runs have a Jaccard similarity of at least
    ``similarity``, and linked texts form a class.  ``first_id`` is the smallest id with that text,
    ``class_id`` the smallest of the class, and ``n_links`` counts the other texts it is linked to.

    Copies count once.  A text of fewer than five words is a set of one run; null, empty and blank
    texts are linked to nothing.  With ten runs, a pair is missed with a chance under one in a hundred.
    """
    key = F.xxhash64(F.lit("text"), F.coalesce(F.col(text), F.lit("")))
    folded = F.lower(F.coalesce(F.col(text), F.lit(""))).cast("binary")
    keyed = docs.select(F.col(identity).alias("id"), key.alias("text_key"), folded.alias("folded"))

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles = [run_hashes(word_hashes(t), SHINGLE_WORDS) for t in batch["folded"]]
            found = pd.DataFrame({"text_key": batch["text_key"], "sketch": [sketch(s).tobytes() for s in shingles]})
            yield found[[len(s) > 0 for s in shingles]]

    texts = stage(keyed.groupBy("text_key").agg(F.min("id").alias("first_id")), "join-texts")
    sketches = stage(keyed.select("text_key", "folded")
                     .mapInPandas(summarise, "text_key bigint, sketch binary")
                     .dropDuplicates(["text_key"]), "join-sketches")
    maybe = stage(components(_candidate_links(sketches, similarity, runs, bucket, depth)), "join-groups")
    sizes = maybe.groupBy("root").agg(F.count("*").alias("n"))
    firsts = (maybe.join(sizes, "root").withColumnRenamed("node", "text_key").join(texts, "text_key")
              .select("text_key", "root", "n", "first_id"))
    members = (firsts.join(keyed.withColumnRenamed("text_key", "key"),
                           F.col("first_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
               .select("text_key", "root", "n", "folded").dropDuplicates(["text_key"]))
    judged = stage(_exact_links(members, similarity, bucket), "join-links")
    links = judged.groupBy("text_key").agg(F.sum("links").alias("n_links"))
    classes = components(judged.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    found = stage(texts.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
                  .join(links, "text_key", "left")
                  .select("text_key", "first_id", F.coalesce("root", "text_key").alias("root"),
                          F.coalesce("n_links", F.lit(0)).alias("n_links")), "join-classes")
    class_ids = found.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return found.join(class_ids, "root").select("text_key", "first_id", "class_id", "n_links")


def document_classes(docs: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """``docs`` with the ``class_id`` and ``n_links`` of their texts; see ``near_duplicates``."""
    found = near_duplicates(docs, text=text, **options).drop("first_id")
    key = F.xxhash64(F.lit("text"), F.coalesce(F.col(text), F.lit("")))
    return (docs.drop("class_id", "n_links").withColumn("text_key", key).join(found, "text_key")
            .select(*[c for c in docs.columns if c not in ("class_id", "n_links", "text_key")],
                    "class_id", "n_links"))
