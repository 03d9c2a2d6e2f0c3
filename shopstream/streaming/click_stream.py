"""Continuous click metrics: raw click stream to running report totals.

One query parses each message once, gives clicks their first-visit flags from
state, and writes per micro-batch

* ``rejects/batch_id=N``: messages that cannot be decoded;
* ``report_deltas/batch_id=N``: what this batch adds to the six reports, in long form;
* ``history_deltas/batch_id=N``: each visitor's last click in this batch;
* ``totals``: the running totals themselves, of the months that the batch
  touches (:mod:`shopstream.operators.month_totals`), so they are current
  after every micro-batch.

A replayed micro-batch (after a crash or restart) recomputes the same rows
from the same state version and overwrites its own folders, so
nothing is counted twice.  The current visitor history is the stored history
refreshed with the latest delta per visitor (:func:`current_history`).
:func:`fold_clicks` takes finished micro-batches into new stored totals and
history for loads outside the stream.  An output folder belongs to one
checkpoint, because batch ids restart at 0 with a new checkpoint.

There is no watermark: late clicks always reach the totals, and the
micro-batch plays the role of a short flush window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream import schemas
from shopstream.functions.columns import filter_computed, is_blank
from shopstream.operators.clicks import CLICK_COLUMNS, area, parse_click_messages
from shopstream.operators.month_totals import add_to_totals, month_totals, start_totals
from shopstream.operators.totals import accumulate_totals, stored_totals, totals_as_stored
from shopstream.operators.traffic import LONG_COLUMNS, all_reports
from shopstream.operators.visitors import FLAG_COLUMNS, refresh_history, visitor_key
from shopstream.session import ensure_state_store, remove_folder
from shopstream.sources.topics import click_topic
from shopstream.streaming.folds import NO_BATCH, batches, last_finished, mark_finished, mark_folded
from shopstream.streaming.visitor_state import VISITOR_GROUPS, flag_stream

ADAPTIVE = "spark.sql.adaptive.enabled"
REPORT_DELTAS = "report_deltas"
HISTORY_DELTAS = "history_deltas"
LIVE_TOTALS = "totals"
TOTALS = "metric_totals"
HISTORY = "user_history"
REJECTS = "rejects"
FLAGS = "flags"

REPORT_DELTA_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("channel_id", T.StringType()),
    T.StructField("period", T.StringType()), T.StructField("dimension", T.StringType()),
    T.StructField("grain", T.StringType()),
    *[T.StructField(m, T.LongType()) for m in ("visited", "pv", "uv", "new_count", "old_count")],
    T.StructField("batch_id", T.LongType()),
])
HISTORY_DELTA_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("channel_id", T.StringType()),
    T.StructField("last_visited_ms", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def batch_last_visits(flagged: DataFrame) -> DataFrame:
    """Each visitor's last click (by seq) in a batch, for the history deltas."""
    kept = flagged.filter(~is_blank("user_id") & F.col("channel_id").isNotNull())
    return kept.groupBy("user_id", "channel_id").agg(
        F.max_by(F.unix_millis("event_time"), F.col("seq")).alias("last_visited_ms"))


def parsed_stream(landed: DataFrame) -> DataFrame:
    """Parsed messages of a landed click stream, with area; ``reason`` tells rejects."""
    return parse_click_messages(click_topic(landed)).withColumn("area", area())


def decoded_stream(landed: DataFrame) -> DataFrame:
    """Valid clicks, with area, of a landed click stream."""
    return filter_computed(parsed_stream(landed), F.col("reason").isNull()).select(*CLICK_COLUMNS, "area")


def run_click_metrics(spark: SparkSession, landed: DataFrame, out_dir: str, checkpoint_dir: str,
                      history: DataFrame | None = None, trigger: dict | None = None,
                      reports: list[str] | None = None, order: str = "arrival",
                      stored: DataFrame | None = None, versions_kept: int = 3,
                      groups: int = VISITOR_GROUPS) -> StreamingQuery:
    """Start the click metrics stream.

    ``landed`` is a streaming DataFrame in the landed click-topic shape
    (:func:`shopstream.sources.topics.stream_landed` or ``stream_kafka``).
    ``history`` (a user_history table) seeds the visitor state and ``stored`` (a
    metric_totals table) the running totals on the first start; later starts
    resume from the checkpoint.  ``trigger`` defaults to ``availableNow``;
    ``reports`` names the reports to keep (all).

    In arrival ``order`` a late click is never a first visit.  In
    ``event_time`` order first visits are exact: a late click that proves to be
    earlier takes its flag from the click counted before, and the totals of both
    rows are corrected.  That order keeps no visitor history.

    Versions of running totals that this run wrote and replaced are removed,
    except the last ``versions_kept`` of each month.

    ``groups`` of visitors share a state value; a checkpoint goes on with the
    number it started with, which was 16 before it could be chosen.
    """
    ensure_state_store(spark)
    flagged = flag_stream(parsed_stream(landed), history, order, groups)
    totals_dir = os.path.join(out_dir, LIVE_TOTALS)
    versions: dict[str, list[int]] = {}

    def write(df: DataFrame, name: str, batch_id: int) -> str:
        path = os.path.join(out_dir, name, f"batch_id={batch_id}")
        df.write.mode("overwrite").parquet(path)
        return path

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()
        # a stream switches adaptive execution off; its outputs would be written as one small file per shuffle partition
        adaptive = session.conf.get(ADAPTIVE)
        session.conf.set(ADAPTIVE, "true")
        try:
            clicks = batch.filter(F.col("reason").isNull())
            write(batch.filter(F.col("reason").isNotNull()).select("seq", "topic_partition", "topic_offset", "value", "reason"),
                  REJECTS, batch_id)
            deltas = write(all_reports(clicks, reports), REPORT_DELTAS, batch_id)
            if order == "arrival":
                write(batch_last_visits(clicks), HISTORY_DELTAS, batch_id)
            if batch_id == 0:
                empty = session.createDataFrame([], schemas.METRIC_TOTALS)
                start_totals(totals_dir, stored_totals(empty if stored is None else stored))
            for month in add_to_totals(session, totals_dir, session.read.schema(REPORT_DELTA_SCHEMA).parquet(deltas), batch_id):
                written = versions.setdefault(month, [])
                if batch_id not in written:
                    written.append(batch_id)
                if len(written) > versions_kept:
                    remove_folder(session, os.path.join(totals_dir, f"version={written.pop(0)}", f"month={month}"))
            mark_finished(session, out_dir, batch_id)
        finally:
            session.conf.set(ADAPTIVE, adaptive)
            batch.unpersist()

    return _start(flagged.writeStream.foreachBatch(write_batch), os.path.join(checkpoint_dir, "metrics"), trigger)


def run_visitor_flags(spark: SparkSession, landed: DataFrame, out_dir: str, checkpoint_dir: str,
                      history: DataFrame | None = None, trigger: dict | None = None,
                      groups: int = VISITOR_GROUPS) -> StreamingQuery:
    """Stream the flagged clicks themselves, in arrival order, to an exactly-once Parquet sink."""
    ensure_state_store(spark)
    flagged = flag_stream(parsed_stream(landed), history, groups=groups).filter(F.col("reason").isNull()).select(
        "seq", "user_id", "channel_id", "event_time", *FLAG_COLUMNS)
    return _start(flagged.writeStream.format("parquet")
                  .option("path", os.path.join(out_dir, FLAGS)),
                  os.path.join(checkpoint_dir, FLAGS), trigger)


def live_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running totals after the last finished micro-batch, in the long form of the reports."""
    return month_totals(spark, os.path.join(out_dir, LIVE_TOTALS), last_finished(spark, out_dir)).select(*LONG_COLUMNS)


def report_deltas(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REPORT_DELTA_SCHEMA).parquet(os.path.join(out_dir, REPORT_DELTAS))


def click_totals(spark: SparkSession, stored: DataFrame, out_dir: str, after: int = NO_BATCH,
                 through: int | None = None, reports: list[str] | None = None) -> DataFrame:
    """Stored report totals plus the deltas of the micro-batches that they do not hold yet.

    ``after`` is the last micro-batch in the stored totals, ``through`` the last
    one to add (all); ``reports`` leaves out the rows of other reports.
    """
    totals = accumulate_totals(stored, batches(report_deltas(spark, out_dir), after, through))
    return totals if reports is None else totals.filter(F.col("report").isin(reports))


def current_history(spark: SparkSession, history: DataFrame, out_dir: str, after: int = NO_BATCH,
                    through: int | None = None) -> DataFrame:
    """Stored visitor history refreshed with the latest visit seen by the stream."""
    deltas = batches(spark.read.schema(HISTORY_DELTA_SCHEMA).parquet(os.path.join(out_dir, HISTORY_DELTAS)),
                     after, through)
    last = (deltas.groupBy("user_id", "channel_id")
            .agg(F.max_by("last_visited_ms", "batch_id").alias("last_visited_ms"))
            .select(visitor_key().alias("row_key"), "user_id", "channel_id", "last_visited_ms"))
    return refresh_history(history, last)


def fold_clicks(spark: SparkSession, stored: DataFrame, history: DataFrame, out_dir: str, target: str,
                after: int = NO_BATCH, reports: list[str] | None = None) -> int:
    """Write stored totals and history with all finished micro-batches to a new location.

    Returns the last micro-batch they hold, which is the next fold's ``after``
    (:func:`shopstream.streaming.folds.folded_through` reads it back).  The
    stream goes on unchanged; its own visitor state needs no fold.
    """
    through = max(after, last_finished(spark, out_dir))
    totals = click_totals(spark, stored, out_dir, after, through, reports)
    totals_as_stored(totals).write.parquet(os.path.join(target, TOTALS))
    current_history(spark, history, out_dir, after, through).write.parquet(os.path.join(target, HISTORY))
    mark_folded(spark, target, through)
    return through


def flag_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, FLAGS))


def stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, REJECTS)).drop("batch_id")
