"""Live event-time windows that also close when a channel falls silent.

Built-in append windows come out only when later data moves the watermark, so
the last windows of a quiet channel stay open.  Here each channel keeps its open
windows in state and closes them in one of two ways: its own newest click lies
far enough behind a window's end, or no click has come for a while, which a
processing-time timer notices.  Every window comes out once; clicks for windows
that are closed already are dropped.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from shopstream.operators.windows import WINDOW_MS
from shopstream.session import ensure_state_store
from shopstream.streaming.click_stream import decoded_stream
from shopstream.streaming.visitor_state import pack, unpack

WINDOWS = "live_windows"

# Ship the processor class by value so Python workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class IdleWindows(StatefulProcessor):
    """Hits per window of one channel."""

    def __init__(self, delay_ms: int, idle_ms: int, size_ms: int):
        self._delay, self._idle, self._size = delay_ms, idle_ms, size_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._channel = handle.getValueState("channel", "newest LONG, closed LONG, packed BINARY")

    def _load(self) -> tuple[int | None, int | None, dict[int, int]]:
        """Newest click, end of the closed time, and the hits of every open window by its start."""
        newest, closed, packed = self._channel.get() or (None, None, None)
        return newest, closed, dict(zip(*unpack((packed,)).to_pydict().values())) if packed else {}

    def _close(self, channel: str | None, newest: int, until: int, windows: dict[int, int]) -> pd.DataFrame:
        """Keep the windows that end after ``until`` and return the others."""
        done = sorted(start for start in windows if start + self._size <= until)
        left = {start: hits for start, hits in windows.items() if start + self._size > until}
        self._channel.update((newest, until, pack([tuple(left), tuple(left.values())]) if left else None))
        return pd.DataFrame({"channel_id": pd.Series([channel] * len(done), dtype=object),
                             "start_ms": pd.Series(done, dtype="int64"),
                             "hits": pd.Series([windows[start] for start in done], dtype="int64")})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        newest, closed, windows = self._load()
        for frame in rows:
            for start, hits in frame.groupby("start_ms")["hits"].sum().items():
                if closed is None or start + self._size > closed:
                    windows[int(start)] = windows.get(int(start), 0) + int(hits)
            newest = max(int(frame["ms"].max()), newest if newest is not None else int(frame["ms"].max()))
        until = newest - self._delay
        for timer in list(self._handle.listTimers()):
            self._handle.deleteTimer(timer[0] if isinstance(timer, tuple) else timer)
        self._handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self._idle)
        yield self._close(key[0], newest, until if closed is None else max(closed, until), windows)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        newest, _, windows = self._load()
        yield self._close(key[0], newest, newest - newest % self._size + self._size, windows)

    def close(self) -> None:
        pass


def run_live_windows(spark: SparkSession, landed: DataFrame, out_dir: str, checkpoint_dir: str, delay_ms: int = 2_000,
                     idle_ms: int = 10_000, size_ms: int = WINDOW_MS, trigger: dict | None = None) -> StreamingQuery:
    """Per-channel hits in event-time windows, to a Parquet sink; quiet channels close after ``idle_ms``.

    Timers need a stream that keeps running, so the default trigger is one
    micro-batch a second.
    """
    ensure_state_store(spark)
    ms = F.unix_millis("event_time")
    clicks = decoded_stream(landed).select("channel_id", "hits", ms.alias("ms"),
                                           (F.floor(ms / size_ms) * size_ms).alias("start_ms"))
    counts = clicks.groupBy("channel_id").transformWithStateInPandas(
        statefulProcessor=IdleWindows(delay_ms, idle_ms, size_ms), outputStructType="channel_id string, start_ms long, hits long",
        outputMode="Append", timeMode="ProcessingTime")
    named = counts.select("channel_id", F.timestamp_millis("start_ms").alias("window_start"),
                          F.timestamp_millis(F.col("start_ms") + size_ms).alias("window_end"), "hits")
    writer = (named.writeStream.format("parquet").outputMode("append").option("path", os.path.join(out_dir, WINDOWS))
              .option("checkpointLocation", os.path.join(checkpoint_dir, WINDOWS)))
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def live_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The windows closed so far."""
    return spark.read.parquet(os.path.join(out_dir, WINDOWS))
