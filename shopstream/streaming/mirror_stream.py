"""Continuous mirroring: row-change stream to current mirrored tables.

Each micro-batch is decoded; rejects and a change summary are written under
``batch_id=N`` (overwritten on replay, so a re-run adds nothing twice).  The
summary keeps, per (table, key), the last delete position and, per column,
the last write with its position, partitioned by table.  Because positions
travel with the data, events apply by log position even when they arrive out
of order or in different micro-batches, and a re-delivered message changes
nothing.  The current mirror is the stored rows with all summaries applied
(:func:`current_mirror`); :func:`publish_mirror` writes it partitioned by
table to a new location for readers.  :func:`fold_mirror` takes finished
micro-batches into a new stored mirror that keeps the log positions, so that a
change which arrives after a fold still applies by log position.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.changes import (
    DECODED_COLUMNS, POSITION_TYPE, WRITE_TYPE, changes_to_mutations, combine_summaries, mirror_state,
    parse_change_messages, refresh_summary, summarize_mutations, without_deleted_writes)
from shopstream.session import stage_table
from shopstream.sources.topics import change_topic
from shopstream.streaming.folds import NO_BATCH, batches, last_finished, mark_finished, mark_folded

SUMMARIES = "summaries"
MIRROR = "mirror"
REJECTS = "rejects"
SUMMARY_SCHEMA = f"table_name string, row_key string, del_pos {POSITION_TYPE}, writes array<{WRITE_TYPE}>"


def parsed_changes(landed: DataFrame) -> DataFrame:
    """Parsed messages of a landed change stream; only rejects, which need it, keep their text.

    A micro-batch is held while its outputs are written, and the text is more than half of it.
    """
    return parse_change_messages(change_topic(landed)).select(
        "seq", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason",
        *[c for c in DECODED_COLUMNS if c != "seq"])


def run_mirror_sync(spark: SparkSession, landed: DataFrame, out_dir: str, checkpoint_dir: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Start the mirror stream over a landed change-topic stream."""
    parsed = parsed_changes(landed)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.filter(F.col("reason").isNotNull()).select("seq", "value", "reason")
             .write.mode("overwrite")
             .parquet(os.path.join(out_dir, REJECTS, f"batch_id={batch_id}")))
            valid = batch.filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)
            summary = summarize_mutations(changes_to_mutations(valid)).select(
                "table_name", "row_key", F.col("del_pos").cast(POSITION_TYPE), F.col("writes").cast(f"array<{WRITE_TYPE}>"))
            (summary.write.mode("overwrite").partitionBy("table_name")
             .parquet(os.path.join(out_dir, SUMMARIES, f"batch_id={batch_id}")))
            mark_finished(batch.sparkSession, out_dir, batch_id)
        finally:
            batch.unpersist()

    writer = (parsed.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", os.path.join(checkpoint_dir, "mirror")))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def summaries(spark: SparkSession, out_dir: str, after: int = NO_BATCH, through: int | None = None) -> DataFrame:
    written = spark.read.schema(f"{SUMMARY_SCHEMA}, batch_id bigint").parquet(os.path.join(out_dir, SUMMARIES))
    return (batches(written, after, through)
            .select("table_name", "row_key", "del_pos", "writes"))


def current_mirror(spark: SparkSession, base: DataFrame | None, out_dir: str) -> DataFrame:
    """Stored mirrored rows with every applied micro-batch folded in."""
    return mirror_state(combine_summaries(summaries(spark, out_dir)), base)


def fold_mirror(spark: SparkSession, folded: DataFrame, out_dir: str, target: str, after: int = NO_BATCH) -> int:
    """Write a stored mirror that holds all finished micro-batches to a new location.

    ``folded`` is the mirror of the last fold (:func:`read_fold`) and ``after``
    its last micro-batch.  Rows without recent changes are copied whole; the first fold starts from
    :func:`shopstream.operators.changes.stored_summary` of plain rows.  Deleted
    rows stay as their delete position.  Returns the last micro-batch it holds.
    """
    through = max(after, last_finished(spark, out_dir))
    recent = stage_table(combine_summaries(summaries(spark, out_dir, after, through)), "recent-changes")
    without_deleted_writes(refresh_summary(folded, recent)).write.parquet(os.path.join(target, MIRROR))
    mark_folded(spark, target, through)
    return through


def read_fold(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(os.path.join(target, MIRROR))


def mirror_since_fold(spark: SparkSession, folded: DataFrame, out_dir: str, after: int) -> DataFrame:
    """Current mirrored rows: a folded mirror and the micro-batches after it."""
    recent = stage_table(combine_summaries(summaries(spark, out_dir, after)), "recent-changes")
    return mirror_state(refresh_summary(folded, recent))


def mirror_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, REJECTS)).select("seq", "value", "reason")


def publish_mirror(spark: SparkSession, base: DataFrame | None, out_dir: str, target: str) -> None:
    """Write the current mirror, one partition per table, to a new location."""
    current_mirror(spark, base, out_dir).write.mode("overwrite").partitionBy("table_name").parquet(target)
