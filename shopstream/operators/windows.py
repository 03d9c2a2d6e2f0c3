"""Late-row restamping and 3-second tumbling windows.

The live reports flush per-window deltas.  A row's window time is the running
maximum event time on its source partition, so a late row joins the current
window instead of being dropped; its calendar labels still use its own event
time.

Scale.  A running maximum per topic partition is a prefix scan over a few
huge groups (a topic has only a handful of partitions), so it is computed in
two levels: a running maximum inside consecutive ranges of one
partition, and the maximum of all earlier ranges of that partition from a
small per-range table.  Ranges hold about equally many rows
(:mod:`shopstream.functions.ranges`), and each task sorts at most one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.ranges import RANGE_ROWS, range_cuts, with_range
from shopstream.operators.traffic import ALL_MEASURES, all_reports

WINDOW_MS = 3_000


def restamp_late(clicks: DataFrame, keep: list[str] | None = None,
                 range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``window_time``: running max of event_time per topic_partition by seq.

    ``clicks`` needs ``topic_partition``, ``seq`` and ``event_time``.  The
    output has ``seq``, ``topic_partition``, ``event_time``, ``window_time``
    and the ``keep`` columns.
    """
    keep = keep or []
    base = with_range(clicks.select("seq", "topic_partition", "event_time", *keep), F.col("seq"),
                      range_cuts(clicks, F.col("seq"), range_rows))
    in_range = (Window.partitionBy("topic_partition", "_range").orderBy("seq")
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = base.withColumn("_run", F.max("event_time").over(in_range))

    per_range = scanned.groupBy("topic_partition", "_range").agg(
        F.max("event_time").alias("_range_max"))
    earlier = (Window.partitionBy("topic_partition").orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_range.select(
        F.col("topic_partition").alias("_tp"), F.col("_range").alias("_r"),
        F.max("_range_max").over(earlier).alias("_before"))

    joined = scanned.join(
        carry, (F.col("topic_partition").eqNullSafe(F.col("_tp")))
        & (F.col("_range") == F.col("_r")), "left")
    window_time = F.greatest(F.col("_run"), F.col("_before"))
    return joined.select("seq", "topic_partition", "event_time",
                         window_time.alias("window_time"), *keep)


def window_start(size_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned window of ``window_time``; a time on a boundary starts a window."""
    return F.timestamp_millis(F.floor(F.unix_millis("window_time") / F.lit(size_ms)) * F.lit(size_ms))


def window_end(size_ms: int = WINDOW_MS) -> Column:
    return F.col("window_start") + F.expr(f"INTERVAL {size_ms} MILLISECONDS")


def tumbling_reports(flagged: DataFrame, reports: list[str] | None = None, size_ms: int = WINDOW_MS) -> DataFrame:
    """What every channel report gains per window: its measures over the window's clicks only.

    ``flagged`` are clicks with visitor flags and ``window_time``.  Flags belong
    to clicks, so a visitor counts in one window and the windows of a report row
    add up to the report.  Rows and periods are those of :func:`all_reports`.
    """
    deltas = all_reports(flagged.withColumn("window_start", window_start(size_ms)), reports, by=("window_start",))
    return deltas.select("report", "channel_id", "period", "dimension", "grain",
                         "window_start", window_end(size_ms).alias("window_end"), *ALL_MEASURES)


def tumbling_hits(restamped: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Sum of hits per (channel_id, window) of ``size_ms`` aligned to the epoch.

    Nothing is dropped for lateness: the window time already absorbed it.
    """
    return (restamped
            .withColumn("window_start", window_start(size_ms))
            .groupBy("channel_id", "window_start")
            .agg(F.sum("hits").cast("bigint").alias("hits"))
            .select("channel_id", "window_start", window_end(size_ms).alias("window_end"), "hits"))
