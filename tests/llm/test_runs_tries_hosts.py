"""Periodic runs, conversation tries and host rules against brute-force versions, over rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from feedyard.llm.host_rules import host_failure_rates, text_measures, with_host_verdicts
from feedyard.llm.jobs import host_quality, run_digests
from feedyard.llm.periodic import collapsed_runs
from feedyard.llm.prefix_trie import prefix_trie
from feedyard.llm.words import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _runs(words):
    """(start, length, period) of every run, by comparing all words one period apart for every period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                run = words[start:at + period]
                if not any(run[p:] == run[:-p] for p in range(1, period)):
                    found.append((start, len(run), period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def _without(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _repetitive_texts(rng, n):
    for _ in range(n):
        words = []
        for _ in range(rng.randrange(6)):
            period = rng.choice([1, 2, 3, 5, 8, 9, 12, 16, 17, 33, 50])
            unit = [rng.choice("abc") if rng.random() < 0.7 else str(rng.randrange(50)) for _ in range(period)]
            words += (unit * 8)[:int(period * rng.uniform(1, 7))] + rng.choices("abcd", k=rng.randrange(4))
        yield " \n".join(words)


def test_runs_match_brute_force(spark, odd_docs, no_docs):
    texts = [*_repetitive_texts(random.Random(7), 400), None, "", " \x85 "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in docs.select("doc_id", collapsed_runs(F.col("text")).alias("f")).select("doc_id", "f.*").collect()}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = _runs(words)
        assert [tuple(r) for r in found[i].runs] == runs and found[i].n_words == len(words)
        assert found[i].collapsed == _without(words, runs)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(digests[i])[1:] == (
            len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None,
            _sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs)), _sha256(_without(words, runs)))
    odd = {r.doc_id: r.f for r in odd_docs.select("doc_id", collapsed_runs(F.col("text")).alias("f")).collect()}
    assert len(odd) == 12 and odd[9].collapsed == "long" and tuple(odd[9].runs[0]) == (0, 60_000, 1)
    assert run_digests(no_docs).count() == 0


def test_long_periods_in_a_long_text_are_found_quickly(spark):
    unit = " ".join(map(str, range(30_000)))
    docs = spark.createDataFrame([(1, " ".join([unit] * 4))], "doc_id int, text string")
    assert tuple(run_digests(docs).first())[1:5] == (1, 0, 120_000, 30_000)


def _trie(conversations):
    """All nodes of the trie, from lists of (role, text) by id."""
    members, ending, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ending[tuple(turns)].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    nodes, leaves, saved = [], {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(WORD.findall(path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * words
        nodes.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                      len(children[path]), leaves[path], saved[path], _sha256(",".join(map(str, sorted(ending[path]))))))
    return Counter(nodes)


def test_trie_matches_brute_force_however_it_is_partitioned(spark):
    rng = random.Random(8)
    chats = {3 * c: [(rng.choice(["user", "assistant", ""]), rng.choice(["hi there", "", "one two  three", "x"]))
                     for _ in range(rng.choice([0, 1, 2, 3, 6]))] for c in range(200)}
    for c in range(0, 600, 6):  # many equal conversations, more than a partition holds
        chats[c] = [("user", "the same question")] * 5
    rows = [(c, i or None, role or None, text or None) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x")], "conv_id int, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in [*chats, None]], "conv_id int")
    for partitions in (1, 9):
        assert Counter(tuple(r) for r in prefix_trie(turns, ids, partitions=partitions).collect()) == _trie(chats)
    assert prefix_trie(turns.where("false")).count() == 0
    only_empty = prefix_trie(turns.where("false"), ids.where("conv_id = 3")).collect()
    assert [tuple(r) for r in only_empty] == list(_trie({3: []}))


def _measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    phrases = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(phrases)
    repeated = {i + k for i, phrase in enumerate(phrases) if n[phrase] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_match_brute_force(spark, odd_docs):
    rng = random.Random(9)
    parts = ["a", "b", "é", "\U0001f600", "\n", " ", "\t", "\x85", "\x1c", "#", "<"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1000)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for rows in (docs, odd_docs):
        for r in rows.select("text", text_measures(F.col("text")).alias("m")).collect():
            assert tuple(r.m) == _measures(r.text)


def test_documents_of_bad_hosts_go_but_few_failures_condemn_none(spark, odd_docs, no_docs, tmp_path):
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "bad", "short") for i in range(95)] + [(100 + i, "bad", prose) for i in range(5)]
    rows += [(200 + i, f"good{i % 9}", prose) for i in range(900)] + [(2000, "new", "short"), (2001, "new", prose), (2002, None, prose)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    measured = docs.withColumn("m", text_measures(F.col("text"))).select("*", "m.*")
    kept = {r.doc_id: (r.base_failed, r.kept) for r in with_host_verdicts(measured).collect()}
    assert len(kept) == len(rows) and kept[0] == (True, False) and kept[100] == (False, False)
    assert all(kept[i] == (False, True) for i in (200, 1099, 2001, 2002)) and kept[2000] == (True, False)
    rates = {r.host: r.too_short for r in host_failure_rates(measured, "source").collect()}
    assert 0.8 < rates["bad"] < 0.95 and 0 < rates["good0"] < rates["new"] < 0.5
    for name, rows_of in (("odd", odd_docs), ("none", no_docs)):
        rows_of.withColumn("source", F.lit(None).cast("string")).write.parquet(str(tmp_path / name / "documents.parquet"))
        assert host_quality(spark, str(tmp_path / name)).count() == rows_of.count()


def test_slices_hold_every_text_once():
    texts = pa.array(["a" * 10, None, "b" * 25, "", "c"] * 3)
    parts = list(slices(texts, 20))
    assert pa.concat_arrays(parts).equals(texts) and len(parts) > 3 and list(slices(texts[:0])) == []
