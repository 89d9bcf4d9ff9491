"""Removing passages that an earlier document already has, by relative Lempel-Ziv factors.

A document is parsed against reference blocks, pieces of the documents before it.  Blocks are cut
where the content says so: each window of 50 words belongs to the run of ten words with the smallest hash
in it, its anchor, and the neighbouring windows with one anchor form a block.  Equal passages are
therefore cut alike wherever they stand, and a block finds its reference by a hash.

Matching blocks in a row form a factor, which is as long as the passage they share.  Where a factor
ends, a block is equal only in part.  Its windows are then checked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.shingles import joined, run_hashes, span_hashes, word_hashes
from feedyard.llm.staging import stage

ANCHOR_WORDS = 10


def cut_blocks(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, anchor) of each block of a text's word hashes."""
    least, seen, width = run_hashes(words, ANCHOR_WORDS), 1, window - ANCHOR_WORDS + 1
    while seen < width:  # the least of twice as many runs each time
        step = min(seen, width - seen)
        least, seen = np.minimum(least[:-step], least[step:]), seen + step
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return starts, np.diff(np.append(starts, len(least))), least[starts].view(np.int64)


def _repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(id, text_key, start, n): runs of ``n`` windows of a text that a smaller id has as well."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for id_, key, text in batch.itertuples(index=False):
                words = word_hashes(text)
                if len(words) < window:
                    continue
                starts, n, anchors = cut_blocks(words, window)
                yield {"id": np.full(len(n), id_), "text_key": np.full(len(n), key), "start": starts, "n": n,
                       "anchor": anchors, "content": span_hashes(words, starts, starts + n + window - 1).view(np.int64)}

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for id_, key, text, starts, ns, anchors in batch.itertuples(index=False):
                at = np.concatenate([np.arange(s, s + n) for s, n in zip(starts, ns)])
                yield {"id": np.full(len(at), id_), "text_key": np.full(len(at), key), "start": at,
                       "anchor": np.repeat(anchors, ns), "content": span_hashes(word_hashes(text), at, at + window).view(np.int64)}

    identity = "id bigint, text_key bigint, start int"
    texts = docs.where("id IS NOT NULL").select("id", "text_key", F.col("text").cast("binary").alias("text"))
    blocks = stage(texts.mapInPandas(lambda rows: joined(cut(rows)), f"{identity}, n int, anchor bigint, content bigint"), "passage-blocks")
    references = stage(blocks.groupBy("anchor", "content").agg(F.min("id").alias("first"), F.max("id").alias("last")),
                       "passage-references")
    varied = references.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1")
    of_interest = references.join(varied, "anchor", "left").where("first < last OR contents > 1")
    matched = stage(blocks.join(of_interest, ["anchor", "content"]), "passage-matches")
    whole = matched.where("id > first").select("id", "text_key", "start", "n")

    partly = (matched.where("id = first AND contents > 1").groupBy("id", "text_key")
              .agg(F.collect_list(F.struct("start", "n", "anchor")).alias("open")))
    windows = stage(texts.join(partly, ["id", "text_key"])
                    .select("id", "text_key", "text", "open.start", "open.n", "open.anchor")
                    .mapInPandas(lambda rows: joined(check(rows)), f"{identity}, anchor bigint, content bigint"), "passage-edges")
    earliest = stage(windows.groupBy("anchor", "content").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                     .where("first < last").drop("last"), "passage-edges")
    edges = (windows.join(earliest, ["anchor", "content"]).where("id > first")
             .select("id", "text_key", "start", F.lit(1).alias("n")))
    return whole.union(edges)


def drop_repeated_passages(docs: DataFrame, *, text: str = "text", identity: str = "doc_id",
                           window: int = 50) -> DataFrame:
    """``docs`` without words inside a run of ``window`` words that a document of smaller id has.

    Passages are judged on the input, so a removed one still counts as what later ones repeat.  The
    words that stay are joined by single spaces.  Two columns are added, replacing any of the same
    name: ``n_words`` before and ``n_removed``.

    Ids are whole numbers.  A null text has no words and becomes empty.  A row without an id loses
    nothing and is nobody's reference; rows that share an id are not earlier than each other.
    """
    key = F.xxhash64(F.lit("text"), F.coalesce(F.col(text), F.lit("")))
    judged = docs.select(F.col(identity).cast("long").alias("id"), key.alias("text_key"), F.col(text).alias("text"))
    spans = (_repeated_windows(judged, window).groupBy("id", "text_key")
             .agg(F.collect_list(F.struct("start", "n")).alias("__spans")))

    @F.pandas_udf("text binary, n_words long, n_removed long")
    def keep(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        rows = []
        for text_, start, n in zip(texts, starts, lengths):
            words = (text_ or b"").split()
            n_words = len(words)
            if start is not None and len(start):
                edge = np.zeros(n_words + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + n + window - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            rows.append((b" ".join(words), n_words, n_words - len(words)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return (docs.select(*columns, key.alias("__key"))
            .join(spans.select(F.col("id").alias("__id"), F.col("text_key").alias("__text_key"), "__spans"),
                  (F.col(identity) == F.col("__id")) & (F.col("__key") == F.col("__text_key")), "left")
            .withColumn("__kept", keep(F.col(text).cast("binary"), F.col("__spans.start"), F.col("__spans.n")))
            .select(*[F.col("__kept.text").cast("string").alias(c) if c == text else F.col(c) for c in columns],
                    "__kept.n_words", "__kept.n_removed"))
