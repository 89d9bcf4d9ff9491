"""Runs the corpus operators over whole tables; each job takes the session and a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.bpe import round_trip, shared_coder
from feedyard.llm.decontamination import leaked_questions
from feedyard.llm.host_rules import text_measures, with_host_verdicts
from feedyard.llm.html_text import extracted_text
from feedyard.llm.jaccard import document_classes
from feedyard.llm.language import predicted_language, train_languages
from feedyard.llm.line_dedup import drop_repeated_lines
from feedyard.llm.passages import drop_repeated_passages
from feedyard.llm.periodic import collapsed_runs
from feedyard.llm.sharding import shard_documents, stored_bytes
from feedyard.llm.simhash import as_text, fingerprints, following_ids, likeness, near_fingerprints
from feedyard.llm.staging import stage
from feedyard.llm.toxicity import toxicity_score, train_toxicity
from feedyard.sources.tables import load_table

SHARDS = 16


def byte_balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard of 16 with near-equal bytes, and its slot there."""
    placed = shard_documents(load_table(spark, tables, "documents"), SHARDS)
    return placed.select(
        "doc_id", stored_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, compared with each other.

    In the edited text, the next document's opening replaces the last quarter.  The last column
    counts the other fingerprints of the corpus that differ from a document's in up to 3 bits.
    A repeated row of the table is fingerprinted once and returned as often as it occurs.
    """
    docs = load_table(spark, tables, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = following_ids(docs, "doc_id")
    openings = (docs.join(order, docs.doc_id.eqNullSafe(order.next_id))
                .groupBy("id").agg(F.min(F.expr("left(text, n_chars div 4)")).alias("opening")))
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 4)"),
                      F.expr("left(coalesce(opening, ''), length(text) div 4)"))
    versions = (
        docs.join(openings, docs.doc_id.eqNullSafe(openings.id), "left")
        .withColumn("edited", edited)
        .select("doc_id", F.xxhash64("text").alias("text_key"), F.length("text").cast("long").alias("n_chars"),
                F.sha2("edited", 256).alias("edited_sha256"),
                F.posexplode(F.array("text", "edited")).alias("version", "text")))
    printed = stage(
        fingerprints(versions, "text").groupBy("doc_id", "text_key", "n_chars", "edited_sha256")
        .agg(F.max(F.expr("CASE version WHEN 0 THEN fingerprint END")).alias("own"),
             F.max(F.expr("CASE version WHEN 1 THEN fingerprint END")).alias("after_edit")),
        "fingerprints")
    following = (printed.groupBy(F.col("doc_id").alias("following_id"))
                 .agg(F.min("own").alias("following")))
    after = (order.join(following, order.next_id.eqNullSafe(following.following_id))
             .select("id", "following"))
    prints = printed.select(F.col("own").alias("fingerprint"))
    near = (near_fingerprints(prints, prints).groupBy("query")
            .agg((F.count("*") - 1).alias("near_fingerprints")))
    repeated = (docs.groupBy(F.col("doc_id").alias("repeated_id"), F.xxhash64("text").alias("repeated_key"))
                .agg(F.count("*").alias("copies")).where("copies > 1"))
    return (printed.join(after, printed.doc_id.eqNullSafe(after.id))
            .join(near, F.col("own") == F.col("query"))
            .join(repeated, printed.doc_id.eqNullSafe(repeated.repeated_id)
                  & (printed.text_key == repeated.repeated_key), "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))))
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                    as_text(F.col("after_edit")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("after_edit")).alias("near_edited"),
                    likeness(F.col("own"), F.col("following")).alias("near_next"),
                    "near_fingerprints"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once lines that many documents repeat are dropped."""
    kept = drop_repeated_lines(load_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def _fold(folds: int) -> Column:
    """The part of ``folds`` that a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = load_table(spark, tables, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = train_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        predicted_language(docs, model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def document_toxicity(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labelled ones."""
    docs = load_table(spark, tables, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = train_toxicity(docs, load_table(spark, tables, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page, without menus, adverts and other furniture."""
    pages = load_table(spark, tables, "pages")
    return (pages.select("page_id", "url", extracted_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded with a tokenizer file and decoded again, as digests.

    The file defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    coder = shared_coder(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = load_table(spark, tables, "documents")
    return docs.select("doc_id", round_trip(F.col("text"), coder).alias("coded")).select("doc_id", "coded.*")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question's id."""
    docs = load_table(spark, tables, "documents").select("doc_id", "text")
    leaks = leaked_questions(docs, load_table(spark, tables, "benchmark"))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(leaks, "text_key")
            .select("doc_id", "item_id", "n_windows", "verbatim"))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of near-duplicates and the number of other texts it is linked to."""
    docs = load_table(spark, tables, "documents").select("doc_id", "text")
    return document_classes(docs).select("doc_id", "class_id", "n_links")


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that earlier ones have."""
    kept = drop_repeated_passages(load_table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def host_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the quality rules, given also how other documents of their host do."""
    measured = stage(load_table(spark, tables, "documents")
                     .select("doc_id", "source", text_measures(F.col("text")).alias("measures"))
                     .select("doc_id", "source", "measures.*"), "text-measures")
    return with_host_verdicts(measured).drop("source")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` (doc_id, text): its longest periodic run, and digests of all runs and of what is left."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (docs.select("doc_id", collapsed_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
            .withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
                    F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
