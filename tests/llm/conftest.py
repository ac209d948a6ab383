"""Tables with invented rows of every odd kind."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made up for the tests: nulls, empty and very long texts, ties and repeated rows."""
    long_text = " ".join(f"word{n % 997} and-{n % 31}" for n in range(40_000))
    rows = [
        (1, "one two three four five six seven", "en", "a", 5),
        (2, "one two three four five six seven", "en", "b", 5),
        (2, "one two three four five six seven", "en", "b", 5),
        (3, "One Two three four five six seven", None, None, None),
        (4, None, None, "a", 0), (5, "", "en", None, 0), (6, "  \n ", "fr", "b", 4),
        (7, long_text, "en", "a", len(long_text)), (8, long_text + " end", "en", "c", 1),
        (9, "x", "en", "c", 1), (10, "a  b\n \n c <|endoftext|> d é ü", "de", "d", 1),
        (None, "no id", "en", "a", 1), (11, "9" * 50_000 + " " + "a@" * 5_000, "en", "\U0001f600", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
