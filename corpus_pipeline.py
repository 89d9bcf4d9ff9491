"""From raw documents to token ids: a training corpus in five stages.

``run`` applies the stages to the ``documents`` table of a folder.  Each stage is stored before the
next one reads it, so a lost executor or a restart never repeats a finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.bpe import encoded, shared_coder
from feedyard.llm.decontamination import without_leaks
from feedyard.llm.jaccard import document_classes
from feedyard.llm.language import UNKNOWN, predicted_language, train_languages
from feedyard.llm.line_dedup import drop_repeated_lines
from feedyard.llm.staging import stage
from feedyard.sources.tables import load_table


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text has no letters, so that no language can be told.

    All others stay, also if no document names its language and none can be learned.
    """
    model = train_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("__language", predicted_language(docs, model))
    return found.where(F.col("__language.lang_pred") != UNKNOWN).drop("__language")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that five documents or more repeat, and counts the characters again."""
    kept = drop_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near-duplicates."""
    return document_classes(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(*docs.columns)


def without_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a question of the ``benchmark`` table."""
    return without_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text, by the vocabulary in the folder TOKENIZER_DIR names."""
    coder = shared_coder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return docs.withColumn("token_ids", encoded(F.col("text"), coder))


STAGES = [
    ("language", in_a_known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_class),
    ("benchmark questions", without_benchmark_questions),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages, with their token ids."""
    docs = load_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
