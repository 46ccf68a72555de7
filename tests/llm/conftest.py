"""Documents with everything that real tables hold: nulls, repeats, long texts, clashing names."""

from __future__ import annotations

import pytest

COLUMNS = ("doc_id long, text string, row long, run string, n int, best string, salt int, size int, "
           "print string, block int, length string, kept int, range int, line string, label int")
LONG = "word " * 40_000


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made up for the tests."""
    return [(1, "the quick brown fox jumps over the lazy dog"), (2, "the quick brown fox jumps over the lazy dog"),
            (3, ""), (4, None), (5, LONG), (6, LONG), (7, "É 1 2 3"), (7, "É 1 2 3"), (8, "x"), (None, "x"),
            (None, None), (9, "two\nlines  and\ttabs"), (10, "<|endoftext|> has an id of its own")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return spark.createDataFrame([(i, t, *[None] * 13) for i, t in odd_texts], COLUMNS).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
