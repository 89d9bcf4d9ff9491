"""Finding benchmark questions in documents, even with other numbers, names and units.

Both sides are turned into templates: numbers, names and units become typed slots.  Windows of ten
template words are joined by their hash.  Where a document matches, the slots are compared: a
question that was given new values uses one value wherever the original repeats one.  A copy that
changes only some mentions of a value is found by the windows that keep theirs, if they are most.

Questions too short for a window, or with few words besides slots, are sought as they are: their first
ten words with all values are joined by hash, then the whole question is compared.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.staging import stage

WINDOW = 10
#: Words of a window that must be literal, so that a table of numbers is not a question.
LEAST_LITERALS = 5
#: Units that are slots when they follow a number.
UNITS = tuple(
    "mm cm m km in ft yd mi mg g kg lb lbs oz ml cl l ms s sec secs min mins h hr hrs mph kph kmh kb mb gb tb "
    "usd eur gbp inch inches foot feet stone pence penny percent celsius fahrenheit hertz century centuries".split()
) + tuple(
    f"{unit}s?" for unit in
    "millimetre millimeter centimetre centimeter metre meter kilometre kilometer yard mile acre hectare "
    "milligram gram kilogram kilo ton tonne pound ounce millilitre milliliter litre liter gallon pint quart cup "
    "millisecond second minute hour day week month year decade dollar euro cent degree watt kilowatt volt byte".split())
_NUMBER, _NAME, _UNIT = "\x01", "\x02", "\x03"  # stand before a slot's value
#: Scripts written without spaces; each of their characters counts as a word of an exact search.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_EXACT_WORD = (rf"\p{{N}}+(?:[.,:]\p{{N}}+)*|[{_UNSPACED}]|[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]+"
               r"|[\p{Sm}\p{Sc}%/-]|(?<=[\p{N} ])\*(?=[\p{N} ])")
_FIRST_WORDS = 1 << 16  # slots for the first words of items; more items only fill more of them
_IGNORED = "\t\n\x0b\f\r.,;:!?\"'()[]{}*"


def template_words(text: Column) -> Column:
    """The lower-cased words of a text without punctuation; a slot's value follows its type's mark.

    A number starts with a digit or its sign; a currency sign before it is a unit.  Every capitalised
    word counts as a name, so that a word's type does not depend on the text before it.
    """
    marked = F.translate(F.coalesce(text, F.lit("")), _NUMBER + _NAME + _UNIT, "")
    marked = F.regexp_replace(marked, r"(\p{Lu})(?<![\p{L}\p{N}].)(\p{L}+)", f"{_NAME}$1$2")
    marked = F.regexp_replace(marked, r"([-+\u2212]?\p{Sc})(?=[-+\u2212]?\d)", f" {_UNIT}$1 ")
    marked = F.regexp_replace(marked, r"(\d)(?<![\p{L}\p{N}.,].)([\d.,:/]*)", f"{_NUMBER}$1$2")
    marked = F.regexp_replace(marked, rf"([-+\u2212]){_NUMBER}(?<![\p{{L}}\p{{N}}]..)", f"{_NUMBER}$1")
    marked = F.regexp_replace(marked, rf"({_NUMBER}\S* )({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1{_UNIT}$2")
    spaced = F.translate(F.lower(marked), _IGNORED, " " * 5)  # blanks part words, the rest is dropped
    return F.array_remove(F.split(spaced, " "), "")


def _is_slot(word: Column) -> Column:
    return word < "\x04"


def _runs(hashes: Column, length: int) -> Column:
    """The hash of every run of ``length`` hashes."""
    return F.when(
        F.size(hashes) >= length,
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(hashes) - length + 1, F.lit(1))),
                    lambda i: F.xxhash64(F.slice(hashes, i, length)))
    ).otherwise(F.array().cast("array<bigint>"))


def _windows(words: Column) -> Column:
    """The hash of every run of ten template words, whatever the values in its slots."""
    kinds = F.transform(words, lambda w: F.when(_is_slot(w), F.xxhash64(F.left(w, F.lit(1))))
                        .otherwise(F.xxhash64(w)))
    return F.transform(F.array(kinds), lambda kind: _runs(kind, WINDOW))[0]


def _usable_windows(words: Column) -> Column:
    """The places of an item's windows that have enough literal words."""
    places = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0))))
    return F.filter(F.coalesce(places, F.array().cast("array<int>")), lambda i: F.size(F.filter(
        F.slice(words, i + 1, WINDOW), lambda w: ~_is_slot(w))) >= LEAST_LITERALS)


def _exact_words(text: Column) -> Column:
    """The lower-cased words, numbers and signs of a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(_EXACT_WORD), F.lit(0))


def _exact_leaks(docs: DataFrame, items: DataFrame, broadcast_windows: int) -> DataFrame | None:
    """The (text_key, item_id) of texts with a whole item that windows can miss; None without such items.

    These items have no usable window, or none without names, which a copy in small letters lacks.
    """
    words = F.col("template")
    found_by_window = F.exists(_usable_windows(words), lambda i: ~F.exists(
        F.slice(words, i + 1, WINDOW), lambda w: F.startswith(w, F.lit(_NAME))))
    asked = stage(
        items.select("item_id", "text", template_words(F.col("text")).alias("template")).where(~found_by_window)
        .select("item_id", _exact_words(F.col("text")).alias("asked")).where(F.size("asked") > 0).distinct()
        .select("item_id", "asked", F.least(F.size("asked"), F.lit(WINDOW)).alias("length")), "benchmark-exact")
    lengths = sorted(r.length for r in asked.select("length").distinct().collect())  # ten at most
    if not lengths:
        return None
    hashes = lambda words: F.transform(words, lambda w: F.xxhash64(w))
    openings = asked.select("item_id", "asked", F.coalesce(*[
        F.when(F.col("length") == n, _runs(hashes(F.slice("asked", 1, n)), n)[0]) for n in lengths]).alias("run"))
    if openings.count() <= broadcast_windows:
        openings = F.broadcast(openings)
    key = F.xxhash64("text").alias("text_key")
    slot = lambda word_hash: F.pmod(word_hash, F.lit(_FIRST_WORDS)).cast("int")
    first = {r[0] for r in asked.select(slot(F.xxhash64(F.get("asked", F.lit(0))))).distinct().collect()}
    opens = F.lit(bytearray(i in first for i in range(_FIRST_WORDS)))  # only such words can start an item
    runs = F.transform(F.array(hashes(_exact_words(F.col("text")))), lambda h: F.array_distinct(F.flatten(F.transform(
        F.filter(F.sequence(F.lit(0), F.size(h)),
                 lambda i: F.substr(opens, slot(F.get(h, i)) + 1, F.lit(1)) == F.lit(bytearray([1]))),
        lambda i: F.array(*[F.xxhash64(*[F.get(h, i + k) for k in range(n)]) for n in lengths])))))[0]
    found = stage(docs.where("text IS NOT NULL").select(key, F.explode(runs).alias("run"))
                  .join(openings, "run").select("text_key", "item_id", "asked").distinct(), "benchmark-exact-matches")
    texts = (docs.select(key, "text").join(found.select("text_key").distinct(), "text_key", "left_semi")
             .dropDuplicates(["text_key"]).select("text_key", _exact_words(F.col("text")).alias("words")))
    spaced = lambda words: F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return (found.join(texts, "text_key").where(F.contains(spaced("words"), spaced("asked")))
            .select("text_key", "item_id").distinct())


def leaked_questions(docs: DataFrame, items: DataFrame, *, broadcast_windows: int = 1_000_000) -> DataFrame:
    """One row (text_key, item_id, n_windows, verbatim) for each text that holds part of an item.

    ``docs`` has a ``text``, ``items`` an ``item_id`` and a ``text``; ``text_key`` is the text's
    xxhash64, so copies are judged once.  ``n_windows`` of the item's windows occur; ``verbatim`` says
    whether all slots keep their values.  An item found as a whole counts as one window.  Null texts
    match nothing.

    The items' windows are broadcast up to a counted size, 16 MB by default; more are shuffled.
    """
    item_words = (items.select("item_id", template_words(F.col("text")).alias("item_words")).distinct()
                  .withColumn("usable", _usable_windows(F.col("item_words"))))
    asked = stage(item_words.select("item_id", "usable",
                                    F.posexplode(_windows(F.col("item_words"))).alias("item_at", "window"))
                  .where(F.array_contains("usable", F.col("item_at"))), "benchmark-windows")
    windows = asked.select("window", "item_id", "item_at")
    if windows.count() <= broadcast_windows:
        windows = F.broadcast(windows)
    key = F.xxhash64("text").alias("text_key")
    found = stage(
        docs.where("text IS NOT NULL")
        .select(key, F.posexplode(_windows(template_words(F.col("text")))).alias("at", "window"))
        .join(windows, "window")
        .groupBy("text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("item_ats")), "benchmark-matches")

    texts = (docs.select(key, "text").join(found.select("text_key").distinct(), "text_key", "left_semi")
             .dropDuplicates(["text_key"]).select("text_key", template_words(F.col("text")).alias("words")))
    pairs = F.array_distinct(F.flatten(F.transform("item_ats", lambda at: F.transform(
        F.sequence(at, at + WINDOW - 1), lambda i: F.struct(
            F.get("item_words", i).alias("asked"), F.get("words", i + F.col("shift")).alias("found"))))))
    values = F.filter("pairs", lambda p: _is_slot(p["asked"]))
    unchanged = F.size(F.filter("item_ats", lambda at: F.slice("item_words", at + 1, WINDOW)
                                == F.slice("words", at + F.col("shift") + 1, WINDOW)))
    compared = stage(found.join(texts, "text_key").join(item_words, "item_id")
                     .select("text_key", "item_id", F.size("item_ats").alias("n"), pairs.alias("pairs"),
                             (2 * unchanged > F.size("usable")).alias("mostly_unchanged")),
                     "benchmark-slots")
    leaks = (compared.withColumn("values", values)
             .where(F.col("mostly_unchanged") | (
                F.size("values") == F.size(F.array_distinct(F.transform("values", lambda p: p["asked"])))))
            .select("text_key", "item_id", "n",
                    F.forall("values", lambda p: p["asked"] == p["found"]).alias("same")))
    exact = _exact_leaks(docs, items, broadcast_windows)
    if exact is not None:
        leaks = leaks.unionByName(exact.select("text_key", "item_id", F.lit(1).alias("n"), F.lit(True).alias("same")))
    return (leaks.groupBy("text_key", "item_id")
            .agg(F.max("n").alias("n_windows"), F.max("same").alias("verbatim")))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those whose text holds a benchmark question; null texts stay."""
    leaks = leaked_questions(docs, items).select("text_key").distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_key"], "left_anti")
