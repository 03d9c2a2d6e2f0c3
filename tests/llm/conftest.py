"""Rows that the corpus tests build themselves; all texts here are made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, score double"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text[, lang, source]) tuples, with one more column."""
    def build(rows):
        full = [(*row, *(None,) * (4 - len(row)), 0.5) for row in rows]
        return spark.createDataFrame(full, DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null ids and texts, blanks, a very long text, repeated rows and ties."""
    return [(1, None), (2, ""), (3, " \t\n"), (4, "a b c d e"), (4, "a b c d e"), (5, "a  b c d e"), (None, "a b c d e"),
            (None, None), (6, "x" * 30_000), (7, "é日本 \U0001f600 <|endoftext|> it's  2 x"), (8, "lorem ipsum " * 2_000)]
