"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A feature says whether an n-gram occurs in a text.  Its scale is the log ratio of how often the
n-gram occurs in toxic and in other texts, so the regression starts from what naive Bayes knows
and only has to correct it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.grams import hashed_grams
from feedyard.llm.sampling import bounded_sample
from feedyard.llm.staging import stage

ORDERS = (4, 5, 6)
BITS = 18
_TEXTS = 128  # texts whose n-grams are held together


def present(texts: pd.Series, useful: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each text, its distinct buckets; of the ``useful`` ones only if these are given."""
    last = np.zeros(1 << BITS, np.int32)  # where in a text a bucket was last seen
    for first in range(0, len(texts), _TEXTS):
        part = texts.iloc[first:first + _TEXTS]
        found = [[np.zeros(0, np.uint32)] for _ in part]
        for rows, buckets in hashed_grams(part, ORDERS, BITS):
            if useful is not None:
                kept = np.flatnonzero(useful[buckets])
                rows, buckets = rows[kept], buckets[kept]
            if len(rows):
                span = range(rows[0], rows[-1] + 1)
                for row, own in zip(span, np.split(buckets, np.searchsorted(rows, span[1:]))):
                    found[row].append(own)
        for parts in found:
            buckets = np.concatenate(parts)
            at = np.arange(len(buckets), dtype=np.int32)
            last[buckets] = at
            yield buckets[last[buckets] == at]


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # one for each bucket, 0 where it has no say
    bias: float

    def score(self, texts: pd.Series) -> np.ndarray:
        found = present(texts, self.weights != 0)
        total = np.fromiter((self.weights[b].sum() for b in found), float, len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def log_count_ratios(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int,
                     least_z: float) -> np.ndarray:
    """Log ratio of an n-gram's rates in toxic and other texts; 0 where it may well be chance."""
    toxic, other = toxic + 0.5, other + 0.5
    ratio = np.log(toxic / (n_toxic + 1)) - np.log(other / (n_other + 1))
    return np.where(np.abs(ratio) / np.sqrt(1 / toxic + 1 / other) >= least_z, ratio, 0)


def _fit(features: np.ndarray, ends: np.ndarray, ratios: np.ndarray, labels: np.ndarray,
         penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam; each step takes the next thousand rows or so of a shuffled order.

    ``features`` lists the features of the first row, then those of the second; ``ends`` says where
    each row's list ends.
    """
    weights = np.zeros(len(ratios) + 1)  # the last is the bias
    weights[:-1] = 0.1
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    starts, order = np.append(0, ends[:-1]), np.random.default_rng(1).permutation(len(labels))
    parts = np.array_split(order, -(-len(labels) // 1000))
    for step in range(1, steps + 1):
        rows = parts[step % len(parts)]
        n = (ends - starts)[rows]
        row = np.repeat(np.arange(len(rows)), n)
        here = features[np.repeat(starts[rows] - np.cumsum(n) + n, n) + np.arange(len(row))]
        total = np.bincount(row, (weights[:-1] * ratios)[here], len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[rows]) / len(rows)
        gradient = np.append(ratios * np.bincount(here, error[row], len(ratios)) + penalty * weights[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        rate = 0.05 * min(1, 2 - 2 * step / (steps + 1))  # falls in the second half, so that the weights settle
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000, least_z: float = 3.0,
                   penalty: float = 1e-4, steps: int = 300) -> ToxicityModel:
    """Learns from the whole texts of ``docs`` (doc_id, text) for about ``max_rows`` rows of ``labels``.

    ``labels`` has a ``doc_id`` and ``toxic``; rows without a text or label are ignored.  The chosen
    labels are few enough to broadcast, so texts are never shuffled.  N-gram counts are summed in
    Spark; the driver then receives, for each chosen row, only the n-grams that tell the classes
    apart.  Without both kinds of rows, every text gets the share of toxic rows as its score.
    """
    chosen = bounded_sample(labels.where("toxic IS NOT NULL"), "doc_id", max_rows)
    sample = stage(docs.where("text IS NOT NULL").select("doc_id", "text")
                   .join(F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int"))), "doc_id")
                   .select("text", "toxic"), "toxicity-sample")
    n = {int(r.toxic): r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_other = n.get(1, 0), n.get(0, 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for toxic, buckets in zip(batch["toxic"], present(batch["text"])):
                seen[toxic, buckets] += 1
        at = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"bucket": at, "other": seen[0, at], "toxic": seen[1, at]})

    found = (sample.mapInPandas(count, "bucket int, other bigint, toxic bigint")
             .groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
             .toArrow().to_pandas())
    counts = np.zeros((2, 1 << BITS))
    counts[:, found["bucket"]] = found[["other", "toxic"]].to_numpy().T
    ratios = log_count_ratios(counts[1], counts[0], n_toxic, n_other, least_z)
    useful = ratios != 0
    prior = float(np.log((n_toxic + 0.5) / (n_other + 0.5)))
    if not (n_toxic and n_other and useful.any()):
        return ToxicityModel(np.zeros(1 << BITS), prior)
    shared = docs.sparkSession.sparkContext.broadcast(useful)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"].to_numpy(),
                                "buckets": [b.astype(np.int32) for b in present(batch["text"], shared.value)]})

    table = sample.mapInPandas(features, "toxic int, buckets array<int>").toArrow().combine_chunks()
    lists = table["buckets"].combine_chunks()
    kept = np.flatnonzero(useful)
    place = np.zeros(1 << BITS, np.int32)
    place[kept] = np.arange(len(kept))
    weights, bias = _fit(place[lists.flatten().to_numpy()], np.cumsum(lists.value_lengths().to_numpy()),
                         ratios[kept], table["toxic"].to_numpy(), penalty, steps)
    scaled = np.zeros(1 << BITS)
    scaled[kept] = weights * ratios[kept]
    return ToxicityModel(scaled, bias)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """How likely the whole text is toxic, 0 to 1; null and empty texts get the model's base score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 MB

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return score(F.col(text))
