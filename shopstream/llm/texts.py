"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def without_spaces(text: Column) -> Column:
    """The text with every ASCII white-space character deleted; null counts as empty."""
    return F.translate(text_or_empty(text), ASCII_SPACE, "")


def row_key(doc_id: Column, digest: Column) -> Column:
    """One non-null key per (doc_id, text digest), so that rows without an id stay apart."""
    return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("none")), digest)


def free_name(table: DataFrame, name: str) -> str:
    """``name``, or the name with the first number that no column of the table has."""
    taken = {c.lower() for c in table.columns}
    names = (name if i == 1 else f"{name}_{i}" for i in range(1, len(taken) + 2))
    return next(n for n in names if n.lower() not in taken)


def join_shared(rows: DataFrame, facts: DataFrame, key: str, spread: str, cuts: int = 64) -> DataFrame:
    """Join ``rows`` with the one row of ``facts`` for their key.

    The rows of a key are spread over ``cuts`` groups by a hash of the column
    ``spread``, and the facts go only to groups that exist, so a text that very
    many rows share fills no single task.  ``rows`` is read twice.
    """
    cut = free_name(rows, "cut")
    rows = rows.withColumn(cut, F.pmod(F.xxhash64(spread), F.lit(cuts)))
    return rows.join(rows.select(key, cut).distinct().join(facts, key), [key, cut]).drop(cut)
