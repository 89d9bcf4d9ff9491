"""The trie of conversations: what each shared opening is, who shares it and what storing it once saves.

Conversations are sorted by their turns over the whole cluster, so those with a common opening are
neighbours.  In each partition, the edges between neighbours are taken by the length of their common
opening, longest first, and a union-find joins what they connect: each join creates a node where
conversations part.  A node between two joins has one child and needs no work of its own.

Only the openings of a partition's first and last conversation can go on in another partition.  The
forest of a partition is contracted to these, and what partitions count twice is taken back where
they meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.staging import stage

_KEY_BYTES = 16  # of a turn's digest
_TASK_TURNS = 250_000  # turns that one task holds, about
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
#: What tells an open node, one that may go on in other partitions, and the open parent of any node.
_OPEN = ("node binary, parent binary, part int, ends string, on_first boolean, on_last boolean, is_last boolean, "
         "words long, words_down_to long")


def _common(keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many turns each conversation shares with the next one from the start."""
    shared = np.minimum(sizes[1:], sizes[:-1])
    pair = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = np.flatnonzero((keys[starts[:-1][pair] + turn] != keys[starts[1:][pair] + turn]).any(axis=1))
    np.minimum.at(shared, pair[differ], turn[differ])
    return shared


class _Forest:
    """Union-find over distinct conversations in sorted order; each component knows its topmost node."""

    def __init__(self, sizes: list[int], copies: list[int], ids: list[int], words_until: list[np.ndarray]):
        n = len(sizes)
        self.root, self.words_until = list(range(n)), words_until
        self.depth, self.n_convs, self.conv_id = sizes, copies, ids
        self.children, self.leaves, self.saved = [0] * n, [0] * n, [0] * n
        self.first, self.last, self.ending = list(range(n)), list(range(n)), list(range(n))
        self.chains: list[tuple] = []  # nodes with the same conversations, from the deepest upwards
        self.parents: list[tuple[int, bool, bool]] = []  # conv_id and edges of the node above each chain

    def find(self, x: int) -> int:
        root = self.root
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    def lift(self, c: int, depth: int) -> None:
        """Completes the nodes of a component that lie deeper than ``depth``."""
        self.leaves[c] = self.leaves[c] or 1
        self.chains.append((c, self.conv_id[c], self.depth[c], depth, self.n_convs[c], self.children[c], self.leaves[c],
                            self.saved[c], self.first[c], self.last[c], self.ending[c]))
        until = self.words_until[c]
        self.saved[c] += (self.n_convs[c] - 1) * int(until[self.depth[c]] - until[depth])
        self.depth[c], self.children[c], self.ending[c] = depth, 1, -1

    def join(self, a: int, b: int) -> None:
        """Makes one component of two neighbours whose topmost nodes are the same."""
        self.root[b], self.last[a] = a, self.last[b]
        self.conv_id[a] = min(self.conv_id[a], self.conv_id[b])
        self.ending[a] = max(self.ending[a], self.ending[b])
        for counts in (self.n_convs, self.children, self.leaves, self.saved):
            counts[a] += counts[b]

    def grow(self, common: np.ndarray) -> None:
        """Joins neighbours by the length of what they share, longest first, up to the root."""
        order = np.argsort(-common, kind="stable")
        depths = common[order]
        cuts = np.flatnonzero(np.append(True, depths[1:] != depths[:-1])) if len(order) else np.empty(0, int)
        groups = [(int(depths[s]), order[s:e].tolist()) for s, e in zip(cuts, [*cuts[1:], len(order)])]
        if not groups or groups[-1][0]:
            groups.append((0, []))
        for depth, edges in groups:
            lifted = len(self.chains)
            for edge in edges:
                a, b = self.find(edge), self.find(edge + 1)
                for c in (a, b):
                    if self.depth[c] > depth:
                        self.lift(c, depth)
                self.join(a, b)
            if not depth and self.depth[self.find(0)]:
                self.lift(self.find(0), 0)
            for chain in self.chains[lifted:]:
                top = self.find(chain[0])
                self.parents.append((self.conv_id[top], self.first[top] == 0, self.last[top] == len(self.root) - 1))
        self.lift(self.find(0), -1)
        self.parents.append((0, False, False))


def _prefix_digests(keys: np.ndarray) -> list[bytes]:
    """A digest for each opening of one conversation, the empty one first."""
    digest, found = hashlib.blake2b(digest_size=_KEY_BYTES), [b""]
    for key in keys:
        digest.update(key.tobytes())
        found.append(digest.copy().digest())
    return found


def _partition_nodes(rows: pa.Table) -> dict[str, np.ndarray]:
    """All nodes of a partition's sorted conversations, as columns."""
    ids, part = rows["conv_id"].to_numpy(), rows["part"][0].as_py()
    paths = rows["path"].to_pylist()
    keys = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    sizes = np.array([len(p) // _KEY_BYTES for p in paths])
    starts = np.cumsum(sizes) - sizes
    until = np.append(0, np.cumsum(np.concatenate(rows["words"].to_pylist() or [[]]), dtype=np.int64)).astype(np.int64)
    common = _common(keys, starts, sizes)
    new = np.flatnonzero(np.append(True, (common < sizes[1:]) | (common < sizes[:-1])))  # the first of equal ones
    ends = np.append(new[1:], len(ids))
    openings = [np.append(0, until[s + 1:s + n + 1] - until[s]) for s, n in zip(starts[new].tolist(), sizes[new].tolist())]
    forest = _Forest(sizes[new].tolist(), (ends - new).tolist(), ids[new].tolist(), openings)
    forest.grow(common[new[1:] - 1])

    member, conv_id, top, above, n, children, leaves, saved, first, last, ending = np.array(forest.chains, np.int64).T
    parent_id, parent_first, parent_last = np.array(forest.parents, np.int64).T
    length = top - above
    chain = np.repeat(np.arange(len(top)), length)
    step = np.arange(len(chain)) - np.repeat(np.cumsum(length) - length, length)
    depth = top[chain] - step
    start = starts[new][member][chain]
    words = until[start + depth] - until[start + np.maximum(depth - 1, 0)]
    is_top = depth == above[chain] + 1
    on_first, on_last = first[chain] == 0, last[chain] == len(new) - 1
    digests = _prefix_digests(keys[starts[0]:starts[0] + sizes[0]]), _prefix_digests(keys[starts[-1]:starts[-1] + sizes[-1]])
    above_first = np.where(is_top, parent_first[chain] == 1, on_first)
    above_last = np.where(is_top, parent_last[chain] == 1, on_last)

    def names(of_first: np.ndarray, of_last: np.ndarray, depths: np.ndarray) -> np.ndarray:
        found = np.full(len(depths), None, object)
        for i in np.flatnonzero((of_first | of_last) & (depths >= 0)):
            found[i] = digests[0 if of_first[i] else 1][depths[i]]
        return found

    texts = np.full(len(chain), "", object)
    ended = np.flatnonzero((step == 0) & (ending[chain] >= 0))
    for i, group in zip(ended.tolist(), ending[chain][ended].tolist()):
        texts[i] = ",".join(map(str, ids[new[group]:ends[group]].tolist()))
    is_open = on_first | on_last
    return {
        "conv_id": conv_id[chain], "depth": depth,
        "parent_conv_id": np.where(is_top, parent_id[chain], conv_id[chain]),
        "n_convs": n[chain], "n_children": np.where(step == 0, children[chain], 1), "n_leaves": leaves[chain],
        "saved_tokens": saved[chain] + (n[chain] - 1) * (until[start + top[chain]] - until[start + np.maximum(depth - 1, 0)]),
        "ends_sha256": np.array([None if o else hashlib.sha256(t.encode()).hexdigest() for o, t in zip(is_open, texts)], object),
        "node": names(on_first, on_last, depth), "parent": names(above_first, above_last, depth - 1),
        "part": np.full(len(chain), part, np.int32), "ends": np.where(is_open, texts, None),
        "on_first": on_first, "on_last": on_last, "is_last": on_last & (depth == sizes[-1]),
        "words": words, "words_down_to": until[start + depth] - until[start],
    }


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if held:
        columns = _partition_nodes(pa.Table.from_batches(held))
        kinds = {"node": pa.binary(), "parent": pa.binary(), "ends": pa.string(), "ends_sha256": pa.string()}
        nodes = pa.table({c: pa.array(v, kinds.get(c)) for c, v in columns.items()})
        yield from nodes.to_batches(max_chunksize=50_000)


def _joined_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each node's ids, whose pieces come in order; holds one piece at a time."""
    node, digest = None, None
    for batch in batches:
        for name, ends in batch[["node", "ends"]].itertuples(index=False):
            if name == node:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})
            node, digest = name, hashlib.sha256(ends.encode())
    if digest:
        yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _counted_twice(opened: DataFrame) -> DataFrame:
    """What to add to open nodes so that what neighbouring partitions share counts once."""
    order = Window.orderBy("part")  # one row for each partition
    meeting = opened.where("depth = 0").select("part", F.lead("part").over(order).alias("next_part"))
    following = opened.where("on_first").select(F.col("part").alias("next_part"), "node")
    edge = Window.partitionBy("part")
    deepest = F.max("depth").over(edge)
    return (opened.where("on_last").join(meeting, "part").join(following, ["next_part", "node"])
            .select("node", F.lit(None).cast("long").alias("conv_id"), "depth", F.lit(None).cast("binary").alias("parent"),
                    F.lit(0).cast("long").alias("n_convs"),
                    (-(F.col("depth") < deepest).cast("long")).alias("n_children"),
                    (-F.max("is_last").over(edge).cast("long")).alias("n_leaves"),
                    (F.max("words_down_to").over(edge) - F.col("words_down_to") + F.col("words")).alias("saved_tokens")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, partitions: int | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node at ``depth`` d stands for the first d turns, role and text, of its ``n_convs`` conversations;
    ``conv_id`` is the smallest of them and ``parent_conv_id`` that of the node above, null for the root.
    ``n_leaves`` counts the nodes without children at or below it.  ``saved_tokens`` is the number of words
    that need not be stored or computed again when each node at or below it is kept once.  ``ends_sha256``
    is the digest of the ids, in order and joined by commas, of the conversations that end there.

    Turns go by ``turn``, null first; equal ones by their content.  A null role or text is an empty one, and
    turns without a ``conv_id``, a whole number, belong nowhere.  ``conversations`` (conv_id) names
    conversations that may have no turn; they end at the root.  Without any conversation there is no node.

    All turns of one conversation come together as digests, and ``partitions`` (by default as many as the
    turns need) share the sorted conversations, equal ones included.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    n_words = F.size(F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""))
    keyed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("key"), n_words.alias("words")).alias("said"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(keyed.schema["said"].dataType).alias("said")))
    paths = stage(keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
                  .select("conv_id", F.unhex(F.array_join("said.key", "")).alias("path"), F.col("said.words").alias("words")),
                  "conversation-paths")
    if partitions is None:
        n_turns = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
        partitions = max(turns.sparkSession.sparkContext.defaultParallelism, n_turns // _TASK_TURNS + 1)
    nodes = stage(paths.repartitionByRange(partitions, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                  .withColumn("part", F.spark_partition_id()).mapInArrow(_forests, f"{_NODE}, {_OPEN}"), "partition-tries")

    opened = nodes.where("node IS NOT NULL")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    parts = opened.select("node", "conv_id", "depth", "parent", *sums).unionByName(_counted_twice(opened))
    digests = (opened.where("ends <> ''").select("node", "part", "ends").repartition("node")
               .sortWithinPartitions("node", "part").mapInPandas(_joined_digests, "node binary, ends_sha256 string"))
    merged = stage(parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                             F.min("parent").alias("parent"), *[F.sum(c).alias(c) for c in sums])
                   .join(digests, "node", "left")
                   .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "shared-openings")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above_id"))
    closed = nodes.where("node IS NULL").select("conv_id", "depth", "parent_conv_id", *sums, "ends_sha256", "parent")
    return (closed.unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*closed.columns))
            .join(above, "parent", "left")
            .select("conv_id", "depth", F.coalesce("above_id", "parent_conv_id").alias("parent_conv_id"), *sums, "ends_sha256"))
