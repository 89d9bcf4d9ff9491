"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.grams import hashed_grams
from feedyard.llm.sampling import bounded_sample

ORDERS = (1, 2, 3)
BITS = 16
UNKNOWN = "und"
#: N-grams of a text depend on each other; beyond this many, more text adds no certainty.
EVIDENCE = 30


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # one row a language, one column a bucket

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang_pred`` and ``score``, its probability among the learned languages."""
        total = np.zeros((len(self.languages), len(texts)))
        grams = np.zeros(len(texts))
        for rows, buckets in hashed_grams(texts, ORDERS, BITS):
            first, n = rows[0], rows[-1] - rows[0] + 1
            grams[first:first + n] += np.bincount(rows - first, minlength=n)
            for language, weights in zip(total, self.log_probability):
                language[first:first + n] += np.bincount(rows - first, weights[buckets], n)
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        evidence = total * (np.minimum(grams, EVIDENCE) / np.maximum(grams, 1))
        likely = np.exp(evidence - evidence.max(axis=0))
        best = np.array(self.languages, object)[likely.argmax(axis=0)]
        return pd.DataFrame({"lang_pred": np.where(grams > 0, best, UNKNOWN),
                             "score": np.where(grams > 0, likely.max(axis=0) / likely.sum(axis=0), 0.0)})


def train_languages(labelled: DataFrame, *, max_rows: int = 20_000) -> LanguageModel:
    """Learns from the whole texts of about ``max_rows`` rows of ``labelled`` (doc_id, text, lang).

    Rows without a text or language are ignored.  Counts are summed where the texts are read and
    meet as one row for each language and bucket.  Without any rows, the model knows no language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                seen = counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
                for _, buckets in hashed_grams(texts, ORDERS, BITS):
                    seen += np.bincount(buckets, minlength=1 << BITS)
        for lang, seen in counts.items():
            at = np.flatnonzero(seen)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": seen[at]})

    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    found = (bounded_sample(known, "doc_id", max_rows).select("text", "lang")
             .mapInPandas(count, "lang string, bucket int, n bigint")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(found["lang"].unique())
    counts = np.ones((len(languages), 1 << BITS))
    counts[np.searchsorted(languages, found["lang"]), found["bucket"]] += found["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def predicted_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct (lang_pred, score) for the whole text; ``und`` and 0 if it is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 256 KB a language

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return predict(F.col(text))
