"""Each corpus operator against a brute-force version, over rows made up for the tests."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import in_a_known_language
from feedyard.llm.bpe import BytePairCoder
from feedyard.llm.components import components
from feedyard.llm.decontamination import leaked_questions, without_leaks
from feedyard.llm.html_text import main_text
from feedyard.llm.jaccard import document_classes
from feedyard.llm.jobs import document_fingerprints
from feedyard.llm.language import predicted_language, train_languages
from feedyard.llm.line_dedup import drop_repeated_lines
from feedyard.llm.passages import drop_repeated_passages
from feedyard.llm.sharding import shard_documents
from feedyard.llm.simhash import fingerprints, near_fingerprints
from feedyard.llm.toxicity import toxicity_score, train_toxicity


def test_shards_have_equal_bytes_and_gapless_slots(spark, odd_docs, no_docs):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, "x" * rng.randrange(400) + str(i % 900)) for i in range(4000)], "doc_id int, text string")
    placed = shard_documents(docs, 8, bin_bytes=20_000).toPandas()
    size = placed.text.str.len() + 1
    per_shard = size.groupby(placed.shard).sum()
    assert per_shard.max() - per_shard.min() <= 0.02 * size.sum() / 8 + 2 * size.max()
    for _, rows in placed.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))
    assert shard_documents(odd_docs, 3).count() == odd_docs.count()
    assert shard_documents(no_docs, 3).count() == 0


def test_near_fingerprints_match_brute_force(spark, odd_docs):
    rng = random.Random(2)
    base = [rng.getrandbits(63) for _ in range(60)]
    values = base + [v ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(1, 6))) for v in base]
    rows = spark.createDataFrame([(v,) for v in [*values, values[0], None]], "fingerprint bigint")
    got = {tuple(r) for r in near_fingerprints(rows, rows).collect()}
    assert got == {(a, b, (a ^ b).bit_count()) for a in values for b in values if (a ^ b).bit_count() <= 3}
    found = fingerprints(odd_docs.select("doc_id", "text").where("doc_id IS NOT NULL"), "text").toPandas()
    by_id = found.set_index("doc_id").fingerprint
    assert len(found) == 11 and by_id[0] == by_id[1] == by_id[2] and by_id[4] == by_id[5]
    assert (int(by_id[4]) ^ int(by_id[6])).bit_count() < 16


def test_repeated_lines_stay_in_the_last_document_only(spark, odd_docs, no_docs):
    line = "this line is long enough to be judged by the filter"
    rows = [(i, f"own {i}\n {line.upper() if i % 2 else line}\t\nend") for i in range(6)]
    docs = spark.createDataFrame([*rows, (7, "x" * 50), (8, None)], "doc_id int, text string")
    kept = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, filter_bytes=1 << 16).collect()}
    assert [kept[i] for i in range(5)] == [(f"own {i}\nend", 3, 1) for i in range(5)]
    assert kept[5] == (rows[5][1], 3, 0) and kept[8] == (None, 1, 0)
    assert drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert drop_repeated_lines(no_docs).count() == 0


def test_main_text_leaves_out_furniture():
    page = ('<title>t</title><div class="menu">Home, news</div><div id="c"><h1>Big&amp;small</h1><p>One, two<br>three '
            '<b>bo</b>ld.<p>Second &eacute;.</div><div class="comments"><p>nice, great, wow, good read</p></div>')
    assert main_text(page) == "Big&small One, two three bold. Second é."
    assert main_text(None) == main_text("") == main_text("<ul><li><a href=x>only links</a></ul>") == ""


def test_main_text_is_kept_in_wrappers_named_after_furniture():
    article = "<article><h1>Big</h1><p>One, two, three.</p></article>"
    for name in ("overflow-hidden", "content no-sidebar", "layout with-comments", "widget", "hidden"):
        assert main_text(f'<div class="{name}">{article}</div><div class="site-footer">Foot, note.</div>') == (
            "Big One, two, three.")
    assert main_text(f"<form>{article}</form>") == "Big One, two, three."
    assert main_text('<div class="banner"><p>One, two, three.</p></div><div class="ad-slot">Buy.</div>') == (
        "One, two, three.")
    assert main_text(f'{article}<div class="comments-area"><article>{"Nice, great. " * 50}</article></div>') == (
        "Big One, two, three.")


def test_main_text_keeps_every_part_of_the_article():
    rows = "".join(f"<li>Item {i}, with red, green, blue and some more words.</li>" for i in range(20))
    parts = f"<div><h2>Head</h2><p>A lead.</p></div><p>Short.</p><div><div><ul>{rows}</ul></div></div><section><p>End.</p></section>"
    whole = " ".join(["Head A lead. Short.", *(f"Item {i}, with red, green, blue and some more words." for i in range(20)),
                      "End."])
    links = "<div><a href=x>One</a> <a href=y>Two</a></div>"
    for tag in ("article", "main", "div"):
        assert main_text(f"<body>{links}<{tag}>{parts}</{tag}></body>") == whole


def test_classifiers_learn_and_take_odd_rows(spark, odd_docs, no_docs):
    rng = random.Random(3)
    words = {"aa": ["the", "and", "with", "house"], "bb": ["der", "und", "mit", "haus"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)) + (" you vile scoundrel" if i % 5 == 0 else ""), lang, int(i % 5 == 0))
            for i in range(600) for lang in ["aa" if i % 2 else "bb"]]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, toxic int")
    train, test = docs.where("doc_id % 3 > 0"), docs.where("doc_id % 3 = 0")
    languages, toxic = train_languages(train), train_toxicity(train, train)
    judged = test.select("lang", "toxic", predicted_language(test, languages).alias("l"),
                         toxicity_score(test, toxic).alias("s")).toPandas()
    assert (judged.lang == [r["lang_pred"] for r in judged.l]).all() and ((judged.s >= 0.7) == judged.toxic).all()
    odd = odd_docs.select("doc_id", predicted_language(odd_docs, languages)["lang_pred"].alias("l")).toPandas()
    assert set(odd.l[odd.doc_id < 3]) == {"und"}
    emoji = spark.createDataFrame([("\U0001f600\U0001f600 123",), ("\U00020000",)], "text string")  # the second is a letter
    assert [r[0] == "und" for r in emoji.select(predicted_language(emoji, languages)["lang_pred"]).collect()] == [True, False]
    blank = train_toxicity(no_docs, no_docs.withColumn("toxic", F.lit(1)))
    assert odd_docs.select(toxicity_score(odd_docs, blank)).count() == odd_docs.count()


def test_encoding_is_that_of_byte_pair_merges():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        coder = BytePairCoder(f.read())
    rng = random.Random(4)
    parts = ["a", " ", "  ", "\n", "é", "日本", "😀", "'s", "ll", "12", "<|endoftext|>", "====", "the", " The", "\x85", "\0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)] + ["a" * 3000, ""]
    texts.append("".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(100_000)))  # one word
    expected = Tokenizer.from_file(path)
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == expected.encode(text, add_special_tokens=False).ids
        assert coder.decode(ids) == text
    assert len(coder.encode([None])[0]) == 0


def test_near_duplicate_links_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        words = [f"w{rng.randrange(5000)}" for _ in range(100)]
        for _ in range(4):
            texts.append(" ".join(words))
            words = words[rng.randrange(12):]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0], None, ""])), "doc_id int, text string")
    sets = {t: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} for t in texts for w in [t.split()]}
    links = {t: sum(u != t and len(s & v) >= 0.8 * len(s | v) for u, v in sets.items()) for t, s in sets.items()}
    got = document_classes(docs, bucket=3).toPandas().set_index("doc_id")
    assert all(got.n_links[i] == links[t] for i, t in enumerate(texts))
    assert got.class_id[160] == got.class_id[0] == 0
    odd = document_classes(odd_docs)
    assert odd.columns == [*odd_docs.columns, "class_id", "n_links"] and odd.count() == odd_docs.count()
    assert document_classes(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50) if i != 20] + [(90, 90)], "a bigint, b bigint")
    assert Counter(r.root for r in components(edges).collect()) == {0: 21, 21: 30, 90: 1}


def test_repeated_passages_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(6)
    pool = [[f"p{k}_{i}" for i in range(70)] for k in range(5)]
    texts = []
    for _ in range(60):
        words = [f"w{rng.random()}" for _ in range(rng.randrange(40))]
        start = rng.randrange(30)
        texts.append(words + rng.choice(pool)[start:] + [f"e{rng.randrange(3)}"] * rng.randrange(60))
    seen, expected = set(), []
    for words in texts:
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen |= set(windows)
        expected.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    docs = spark.createDataFrame([(i, "\n".join(w)) for i, w in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert [got[i] for i in range(60)] == expected
    assert drop_repeated_passages(odd_docs).count() == odd_docs.count()
    assert drop_repeated_passages(no_docs).count() == 0


def test_questions_with_new_values_are_leaks(spark, odd_docs, no_docs):
    asked = "Yesterday Tom bought 5 red apples and 4 green pears, then Tom ate 5 apples again at home"
    renamed = asked.replace("Tom", "Anna").replace("5", "7")
    broken = asked.replace("ate 5", "ate 6")
    docs = spark.createDataFrame([(1, f"So. {asked}"), (2, renamed), (3, broken), (4, None)], "doc_id int, text string")
    items = spark.createDataFrame([(9, asked)], "item_id int, text string")
    leaks = leaked_questions(docs, items)
    found = docs.join(leaks, F.xxhash64("text") == leaks.text_key).collect()
    assert {(r.doc_id, r.verbatim) for r in found} == {(1, True), (2, False)}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {3, 4}
    assert without_leaks(odd_docs, items).count() == odd_docs.count()
    assert without_leaks(no_docs, items).count() == leaked_questions(docs, no_docs.select(
        F.col("doc_id").alias("item_id"), "text")).count() == 0


def _leaks(spark, texts, questions):
    """The (text, question) numbers and whether the values are the question's."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    leaks = leaked_questions(docs, spark.createDataFrame(list(enumerate(questions)), "item_id int, text string"))
    return {(r.doc_id, r.item_id): r.verbatim
            for r in docs.join(leaks, F.xxhash64("text") == leaks.text_key).collect()}


def test_a_copy_with_one_changed_mention_is_a_leak(spark):
    asked = " ".join(f"{w} and then Tom goes on to the {w} shop with 5 others" for w in ("red", "green", "blue", "old"))
    assert _leaks(spark, [asked.replace("blue and then Tom", "blue and then Anna")], [asked]) == {(0, 0): False}


def test_common_names_amounts_and_units_can_change(spark):
    pairs = [("Tom has 5 apples. Tom buys 3 more. Tom eats 2 apples now.", "Tom", "Anna"),
             ("She pays $15 for the old book and then $15 for the new one.", "$15", "\u00a37"),
             ("At night it was -5 outside and the wind was very cold there.", "-5", "12"),
             ("He walks 5 kilometers to the shop and then rests for 1 hour there.", "5 kilometers", "1 mile"),
             ("The bag holds 9 pounds of rice and was 4 feet from us.", "4 feet", "3 inches")]
    found = _leaks(spark, [asked.replace(old, new) for asked, old, new in pairs], [asked for asked, _, _ in pairs])
    assert found == {(i, i): False for i in range(len(pairs))}


def test_short_questions_are_found_as_a_whole(spark):
    asked = ["What is the capital of France?", "Add 7 12 3 5 8 4 9 6 11 and 2.", "\u6cd5\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc\uff1f",
             "How many legs do three cats and two birds have?"]
    texts = [f"Well, {question} Nobody knows." for question in asked]
    texts[2] = f"\u8bf7\u95ee{asked[2]}\u8c22\u8c22"
    others = ["What is the capital of Spain?", "Add 7 12 3 5 8 4 9 6 11 and 3.", None, "", asked[3].lower()]
    assert _leaks(spark, texts + others, asked) == {(i, i): True for i in range(4)} | {(8, 3): True}


def test_documents_that_name_no_language_stay(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = in_a_known_language(spark, unlabelled, "")
    assert kept.count() == odd_docs.where("text IS NOT NULL AND trim(BOTH ' \n' FROM text) != ''").count() > 0


def test_repeated_rows_have_a_fingerprint_each(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = document_fingerprints(spark, str(tmp_path))
    assert Counter(r.doc_id for r in found.collect()) == Counter(r.doc_id for r in odd_docs.collect())
