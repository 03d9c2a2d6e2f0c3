"""Finished micro-batches, and how far stored results have taken them in.

A stream job writes one folder per micro-batch and output, and marks the batch
as finished after its last output.  A fold adds the finished batches to stored
results in a new location and notes the last one it holds, so a batch that is
replayed after a fold is not read again.  Batch folders that every reader has
left behind can be removed by the storage's own retention rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINISHED = "finished"
FOLDED = "folded"
NO_BATCH = -1


def _write_batch_number(spark: SparkSession, batch_id: int, path: str) -> None:
    spark.range(batch_id, batch_id + 1, numPartitions=1).write.mode("overwrite").parquet(path)


def mark_finished(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Note that all outputs of a micro-batch are written."""
    _write_batch_number(spark, batch_id, os.path.join(out_dir, FINISHED, f"batch_id={batch_id}"))


def last_finished(spark: SparkSession, out_dir: str) -> int:
    """The newest finished micro-batch, from the names of the marks' folders; no mark is opened, however many there are."""
    marks = spark.read.schema("id bigint").parquet(os.path.join(out_dir, FINISHED)).inputFiles()
    return max((int(mark.split("/")[-2].removeprefix("batch_id=")) for mark in marks), default=NO_BATCH)


def mark_folded(spark: SparkSession, fold_dir: str, batch_id: int) -> None:
    """Complete a fold; a location without this mark is unfinished and must not be used."""
    _write_batch_number(spark, batch_id, os.path.join(fold_dir, FOLDED))


def folded_through(spark: SparkSession, fold_dir: str) -> int:
    """The last micro-batch that a fold holds."""
    return spark.read.schema("id bigint").parquet(os.path.join(fold_dir, FOLDED)).first()[0]


def batches(written: DataFrame, after: int = NO_BATCH, through: int | None = None) -> DataFrame:
    """Rows of the micro-batches after one and up to another; other folders are not read."""
    later = written.filter(F.col("batch_id") > after)
    return later if through is None else later.filter(F.col("batch_id") <= through)
