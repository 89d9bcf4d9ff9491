"""Small tables, made up for the tests, that hold the odd rows every operator must take."""

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, n_lines string"
PROSE = " ".join(f"word{i}" for i in range(120))


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [None, "", " \n ", "one", PROSE, PROSE, PROSE + " more", PROSE.upper(), "é 日本 😀 " * 40, "long " * 60_000,
             "a\nb\n\n"]
    rows = [(i, t, "en" if i % 2 else None, None, len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, PROSE, None, None, None, None, None), rows[4]], COLUMNS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
