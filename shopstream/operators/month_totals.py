"""Running totals that stay current, kept by month.

A load or micro-batch adds its figures to the months that they fall into and
writes only these months anew, as one more version; a month's newest version
holds its totals.  Months that a load leaves alone are neither read nor written.

A version is computed from earlier versions only, so writing it again after a
failure gives the same totals.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.columns import CLICK_GRAINS
from shopstream.operators.totals import TOTALS_KEY, sum_measures
from shopstream.operators.traffic import ALL_MEASURES

START = -1
SCHEMA = ("report string, channel_id string, period string, dimension string, grain string, "
          + ", ".join(f"{m} bigint" for m in ALL_MEASURES) + ", version bigint, month string")


def _with_month(figures: DataFrame) -> DataFrame:
    """Add the part of the totals that a row belongs to: its month, or ``all`` without a period."""
    return figures.withColumn("month", F.coalesce(F.left("period", F.lit(6)), F.lit("all")))


def start_totals(root: str, stored: DataFrame) -> None:
    """Begin with the figures of ``stored`` (as :func:`shopstream.operators.totals.stored_totals` gives them)."""
    figures = stored if "grain" in stored.columns else stored.withColumn("grain", F.lit(None).cast("string"))
    _write(root, _with_month(figures), START)


def sum_by_month(figures: DataFrame) -> DataFrame:
    """One row of sums per key and month.

    The grain is compared as a number, as a maximum of text would make Spark sort all rows instead of hashing them.
    """
    grains = F.array(*[F.lit(g) for g in sorted(CLICK_GRAINS)])
    return (figures.groupBy(*TOTALS_KEY, "month")
            .agg(F.max(F.array_position(grains, F.col("grain"))).cast("int").alias("_grain"), *sum_measures())
            .select(*TOTALS_KEY, "month", F.get(grains, F.col("_grain") - 1).alias("grain"), *ALL_MEASURES))


def _write(root: str, figures: DataFrame, version: int) -> None:
    sum_by_month(figures).write.mode("overwrite").partitionBy("month").parquet(os.path.join(root, f"version={version}"))


def stored_versions(written: DataFrame) -> set[tuple[int, str]]:
    """Version and month of every folder with totals, from the names of the files; none is opened."""
    folders = {file.rsplit("/", 1)[0] for file in written.inputFiles()}
    # Spark encodes special characters of a month in its folder name, and the names once more in the list of files
    names = [[unquote(unquote(name)).partition("=")[2] for name in folder.split("/")[-2:]] for folder in folders]
    return {(int(version), month) for version, month in names}


def month_totals(spark: SparkSession, root: str, through: int | None = None, months: list[str] | None = None) -> DataFrame:
    """Current totals, or those after version ``through``: (report, channel_id, period, dimension, grain, measures, month).

    Only the newest version of each month is read.
    """
    written = spark.read.schema(SCHEMA).parquet(root)
    newest = {month: version for version, month in sorted(stored_versions(written))
              if (through is None or version <= through) and (months is None or month in months)}
    current = [F.struct(F.lit(month).alias("month"), F.lit(version).cast("bigint").alias("version"))
               for month, version in newest.items()]
    return written.filter(F.struct("month", "version").isin(current)).select("month", *TOTALS_KEY, "grain", *ALL_MEASURES)


def add_to_totals(spark: SparkSession, root: str, new: DataFrame, version: int) -> list[str]:
    """Add figures in the long form of the reports as version ``version``; returns the months written.

    ``new`` is read twice, so it should be a stored table.  Keys match exactly
    and null-safely; measures that a report lacks stay null.
    """
    new = _with_month(new.select(*TOTALS_KEY, "grain", *ALL_MEASURES))
    months = sorted(r.month for r in new.select("month").distinct().collect())
    if months:
        before = month_totals(spark, root, version - 1, months)
        _write(root, before.unionByName(new), version)
    return months
