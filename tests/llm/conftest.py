"""Small document tables built by the tests, odd rows included."""

from __future__ import annotations

import pytest

LONG = "word " * 30_000 + "end"

#: Made-up rows: nulls, blanks, repeats, repeated ids, ties, a very long text.
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a"),
    (2, "the QUICK brown fox jumps over the lazy dog near the river bank today", "en", "a"),
    (3, "The quick brown fox jumps over the lazy dog near the river bank tonight", "en", "b"),
    (4, None, "en", "b"), (5, "", None, None), (6, " \n\t ", "en", "a"), (6, " \n\t ", "en", "a"),
    (7, "one", "en", "c"), (8, "ONE", "en", "c"), (8, "two words", "en", "c"), (8, "two words", "en", "c"),
    (None, "no id here", "fr", "c"), (None, "No id here", "fr", None), (9, LONG, "en", "a"),
    (10, "Éa É <|endoftext|> 日本 don't 12 345  x", None, "d"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The rows with extra columns whose names operators may use themselves."""
    extra = ["key", "digest", "size", "copies", "bucket", "part", "row", "hash", "id", "doc", "set_id", "component", "grade", "known"]
    rows = [(*r, len(r[1] or ""), *["x"] * len(extra)) for r in ROWS]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "lang string", "source string", "n_chars long", *(f"{c} string" for c in extra)]))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")


def tuples(df, *columns):
    """The rows as sorted tuples."""
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)
