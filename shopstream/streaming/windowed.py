"""Event-time windows with a watermark, as a separate live view.

Unlike the running totals (which never drop a click), this view follows
event time strictly: the watermark trails the highest event time seen by
``delay`` and rows behind it are dropped; each 3-second window is emitted once
(append mode) when the watermark passes its end, so the newest windows stay
open until later data arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.streaming.click_stream import decoded_stream

WINDOWS = "windows"


def with_event_time(stream: DataFrame, delay: str = "2 seconds",
                    column: str = "event_time") -> DataFrame:
    """Declare ``column`` as event time with a watermark ``delay`` behind the maximum."""
    return stream.withWatermark(column, delay)


def tumbling_metrics(df: DataFrame, keys: list[str], measures: dict[str, Column],
                     size: str = "3 seconds", time_column: str = "event_time") -> DataFrame:
    """Aggregate per tumbling window of ``size`` and ``keys``, flattened."""
    grouped = df.groupBy(F.window(time_column, size).alias("window"), *keys)
    agg = grouped.agg(*[col.alias(name) for name, col in measures.items()])
    return agg.select(*keys, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), *measures)


def run_watermark_windows(spark: SparkSession, landed: DataFrame, out_dir: str,
                          checkpoint_dir: str, delay: str = "2 seconds", size: str = "3 seconds",
                          trigger: dict | None = None) -> StreamingQuery:
    """Per-channel hits in event-time windows, late rows dropped, to a Parquet sink."""
    clicks = decoded_stream(landed)
    counts = tumbling_metrics(with_event_time(clicks, delay), ["channel_id"],
                              {"hits": F.sum("hits").cast("bigint")}, size)
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("path", os.path.join(out_dir, WINDOWS))
              .option("checkpointLocation", os.path.join(checkpoint_dir, WINDOWS)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def window_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, WINDOWS))
