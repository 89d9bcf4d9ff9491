"""Quality rules judged by host: a site most of whose documents fail a rule loses the others too.

Each document is measured once.  Failures are summed by host, and each host's failure rate is drawn
towards that of all hosts by a beta prior fitted to the corpus, so that a host with few documents is
not judged by chance.  The verdicts are joined back to the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.staging import stage
from feedyard.llm.words import slices, split_words

SYMBOLS = "#*$%&|<>"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPAN = 3  # words of a phrase that counts as repeated
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio: spreads close values apart
#: A prior weighs as much as this many documents at most, so that a large host speaks for itself.
_STRONGEST_PRIOR = 1000.0


def rule_failures() -> dict[str, Column]:
    """The rules, each true for a document that fails it, over the columns of ``text_measures``."""
    words = F.col("n_words")
    return {
        "too_short": words < 50,
        "repeated_phrases": 100 * F.col("n_repeat_words") > 50 * words,
        "repeated_lines": F.col("n_dup_lines") * 20 > words,  # a line in twenty words or fewer
        "symbols": F.col("n_symbols") * 10 > words,
        "short_words": F.col("word_chars") < 2 * words,
    }


def _repeated_phrase_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each word, whether a phrase of three words around it occurs twice in its text."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    n = max(0, len(codes) - _SPAN + 1)
    phrase = text[:n].astype(np.uint64) * _MIX
    for k in range(_SPAN):
        phrase = ((phrase ^ (phrase >> np.uint64(31))) + codes[k:k + n]) * _MIX
        phrase ^= phrase >> np.uint64(29)
    whole = np.flatnonzero(text[:n] == text[len(codes) - n:])
    order = whole[np.argsort(phrase[whole])]
    equal = np.flatnonzero(phrase[order[1:]] == phrase[order[:-1]])
    inside = np.zeros(len(codes), bool)
    for k in range(_SPAN):
        inside[order[equal] + k] = inside[order[equal + 1] + k] = True
    return inside


def _measure(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    words, offsets = split_words(texts)

    def per_text(values: np.ndarray, ends: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends])

    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.uint64)
    lines = pc.split_pattern(texts, "\n")
    line = lines.flatten()
    filled = np.flatnonzero(~pc.or_(pc.ascii_is_space(line), pc.equal(line, "")).to_numpy(zero_copy_only=False))
    text = pc.list_parent_indices(lines).to_numpy()[filled]
    _, first = np.unique(text * len(line) + line.dictionary_encode().indices.to_numpy()[filled], return_index=True)
    again = np.bincount(text, minlength=len(texts)) - np.bincount(text[first], minlength=len(texts))
    columns = (np.diff(offsets), per_text(pc.utf8_length(words).to_numpy()),
               pc.count_substring_regex(texts, f"[{SYMBOLS}]").to_numpy(), again,
               per_text(_repeated_phrase_words(codes, offsets)))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_MEASURES)


def text_measures(text: Column) -> Column:
    """A struct of what the rules look at; all are 0 for a null or blank text.

    ``n_words`` between blanks, ``word_chars`` in them, ``n_symbols`` of ``SYMBOLS``, ``n_dup_lines`` that hold a
    word and equal an earlier line, and ``n_repeat_words`` in phrases of three words that the text repeats.
    """
    @F.arrow_udf(", ".join(f"{name} long" for name in _MEASURES))
    def measure(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_measure(part) for part in slices(texts)])

    return measure(text)


def host_failure_rates(measured: DataFrame, host: str) -> DataFrame:
    """One row (host, n_docs, one rate for each rule) for each host, drawn towards the rate of all hosts.

    The prior of a rule is the beta distribution with the mean and the spread of the hosts' rates, less
    the spread that chance alone gives.  A null host has no row.
    """
    rules = rule_failures()
    hosts = stage(measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
                  .agg(F.count("*").alias("n_docs"), *[F.count_if(failed).alias(r) for r, failed in rules.items()]),
                  "host-failures")
    totals = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("n_docs"),
                       *[F.sum(r).alias(r) for r in rules],
                       *[F.sum(F.pow(r, F.lit(2)) / F.col("n_docs")).alias(f"{r}_squares") for r in rules]).first()

    def rate(rule: str) -> Column:
        if not totals.n_docs:
            return F.lit(0.0)
        mean = totals[rule] / totals.n_docs
        chance = mean * (1 - mean)
        spread = totals[f"{rule}_squares"] / totals.n_docs - mean ** 2 - chance * totals.hosts / totals.n_docs
        weight = _STRONGEST_PRIOR
        if spread > 0:
            weight = min(max(chance / spread - 1, 0.0), weight)
        return (F.col(rule) + weight * mean) / (F.col("n_docs") + weight)

    return hosts.select("host", "n_docs", *[rate(r).alias(r) for r in rules])


def with_host_verdicts(measured: DataFrame, *, host: str = "source", most_failures: float = 0.8) -> DataFrame:
    """``measured``, which has the columns of ``text_measures``, with ``base_failed`` and ``kept``.

    ``base_failed`` marks documents that are too short or mostly repeat phrases.  The others are kept
    unless more than ``most_failures`` of their host's documents fail one and the same rule.  A document
    without a host is judged on its own.  Columns of the same two names are replaced.

    Only rejected hosts are joined back, and Spark broadcasts them if their table is small.
    """
    rules = rule_failures()
    rates = host_failure_rates(measured, host)
    rejected = stage(rates.where(F.greatest(*rules) > most_failures)
                     .select(F.col("host").alias("__host"), F.lit(True).alias("__rejected")), "rejected-hosts")
    columns = [F.col(c) for c in measured.columns if c not in ("base_failed", "kept")]
    failed = rules["too_short"] | rules["repeated_phrases"]
    return (measured.join(rejected, F.col(host) == F.col("__host"), "left")
            .select(*columns, failed.alias("base_failed"), (~failed & F.col("__rejected").isNull()).alias("kept")))
