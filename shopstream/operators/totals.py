"""Keyed-table maintenance: running totals, upserts, deletes and lookups.

The stored tables are plain Parquet, so an update is a set operation that
produces the new table, written to a new location:

* :func:`accumulate_totals` adds new report figures onto stored totals with a
  union and one grouped sum (NULL keys group together, sums combine in every
  task before the shuffle);
* :func:`upsert_rows` sets the given cells and keeps the others (full join);
* :func:`delete_rows` removes whole rows (anti join);
* :func:`lookup` enriches rows with a stored cell, ``""`` when missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators.traffic import ALL_MEASURES, REPORT_MEASURES

TOTALS_KEY = ["report", "channel_id", "period", "dimension"]
TOTALS_COLUMNS = TOTALS_KEY + ALL_MEASURES


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.METRIC_TOTALS).parquet(path)


def whole_count(text: Column) -> Column:
    """A stored count as BIGINT; blank, NULL, non-numeric or larger text counts as 0."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.coalesce(F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("bigint")), F.lit(0))


def _measure_for(report: Column, measure: str, value: Column) -> Column:
    """``value`` where the report keeps ``measure``, else NULL."""
    owners = [name for name, ms in REPORT_MEASURES.items() if measure in ms]
    return F.when(report.isin(*owners), value).cast("bigint")


def stored_totals(stored: DataFrame) -> DataFrame:
    """Stored totals with counts as numbers, in the totals shape."""
    return stored.select(
        *TOTALS_KEY,
        *[_measure_for(F.col("report"), m, whole_count(F.col(m))).alias(m)
          for m in ALL_MEASURES])


def sum_measures() -> list[Column]:
    """The sum of every measure; null where no row has it."""
    return [F.sum(m).cast("bigint").alias(m) for m in ALL_MEASURES]


def accumulate_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored totals plus new figures per (report, channel_id, period, dimension).

    Keys match null-safely and exactly; a side without the key counts 0 and
    measures a report does not keep stay NULL.  Because the result is a sum,
    loading clicks in parts gives the same totals as one load.
    """
    fresh = new.select(
        *TOTALS_KEY,
        *[_measure_for(F.col("report"), m, F.coalesce(F.col(m), F.lit(0))).alias(m)
          for m in ALL_MEASURES])
    both = stored_totals(stored).unionByName(fresh)
    return both.groupBy(*TOTALS_KEY).agg(*sum_measures())


def totals_as_stored(totals: DataFrame) -> DataFrame:
    """Running totals in the stored form: counts as text and one row key."""
    text = [F.col(m).cast("string").alias(m) for m in ALL_MEASURES]
    row_key = F.concat_ws(":", "channel_id", "period", "dimension").alias("row_key")
    return totals.select(*TOTALS_KEY, *text, row_key).select(*schemas.METRIC_TOTALS.fieldNames())


def upsert_rows(target: DataFrame, updates: DataFrame, keys: list[str], null_keys: bool = True) -> DataFrame:
    """Set the cells given in ``updates`` and keep every other stored cell.

    A NULL in ``updates`` writes nothing; rows missing from ``target`` are
    created.  Keys match null-safely; without ``null_keys`` they are known to
    be filled, and a target that is bucketed by them is not shuffled.
    """
    value_cols = [c for c in updates.columns if c not in keys]
    new = updates.select(*[F.col(k).alias(f"_n_{k}") for k in keys],
                         *[F.col(c).alias(f"_n_{c}") for c in value_cols])
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(f"_n_{k}")) if null_keys else F.col(k) == F.col(f"_n_{k}") for k in keys])
    merged = target.join(new, cond, "full")
    out = [F.coalesce(F.col(k), F.col(f"_n_{k}")).alias(k) for k in keys]
    for c in target.columns:
        if c in keys:
            continue
        out.append(F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c) if c in value_cols else F.col(c))
    for c in value_cols:
        if c not in target.columns:
            out.append(F.col(f"_n_{c}").alias(c))
    return merged.select(*out)


def delete_rows(target: DataFrame, doomed: DataFrame, keys: list[str]) -> DataFrame:
    """Remove every row of ``target`` whose key appears in ``doomed``."""
    return target.join(doomed.select(*keys).distinct(), keys, "left_anti")


def lookup(probe: DataFrame, table: DataFrame, keys: list[str], column: str,
           default: str = "") -> DataFrame:
    """Add ``column`` from ``table`` to ``probe`` by key; ``default`` when missing."""
    stored = table.select(*keys, F.col(column).alias("_found"))
    return (probe.join(stored, keys, "left")
            .withColumn(column, F.coalesce(F.col("_found"), F.lit(default)))
            .drop("_found"))
