"""First-visit flags on a live click stream, from packed state of visitor groups.

Visitors (user_id, channel_id) are hashed into a fixed number of groups.  All
visits of a group are one packed value in the state store, read and written
once per micro-batch, so the calls to the store grow with the groups and not
with the visitors.  State never expires: "new ever" needs the whole history.

Two orders are offered, as in the batch job:

* arrival: the state keeps each visitor's last click.  Every click gets the time
  of the one before it, and the flags are derived with the column expressions
  of the batch job.
* event time: the state keeps each visitor's earliest click per hour, day, month
  and ever.  A late click that proves to be earlier takes the flag over: the
  click counted before is sent out again with flag -1, the late one with flag 1.
  The state is packed per period as well, so only periods in the micro-batch are read.

Blank users need no state, and neither do rejected messages, which travel with
the clicks so that one query writes both; they are spread over groups of their own.

The stateful operator hands rows to Python one by one.  Clicks therefore travel
through it packed, many clicks of a group in one row, and are handled as whole
columns; that also keeps a visitor with a large share of all clicks cheap.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from shopstream.functions.columns import MS_PER_DAY, MS_PER_HOUR, is_blank
from shopstream.operators.visitors import FLAG_COLUMNS, flags_from_previous, history_millis, month_index, visitor_key

VISITOR_GROUPS = 64
STATELESS_GROUPS = 8

# Rows that a task collects before it packs them by group, and the bytes at which it stops sooner.
PACKED_ROWS = 50_000
PACKED_BYTES = 64 << 20

# Columns that pass through the stateful operator (event time travels as epoch ms).
CARRIED = ["seq", "hits", "user_id", "channel_id", "browser", "network", "area"]
VISITOR = ["user_id", "channel_id"]
#: What the state keeps of a first visit.
CLICK = [*VISITOR, "ms", "seq", "browser", "network", "area"]
REJECTED = ["reason", "value", "topic_partition", "topic_offset"]
#: Flag, and the columns that name its period and the part of the state that holds it.
GRAINS = (("is_new", "ever", "ever"), ("is_hour_new", "hour", "day"), ("is_day_new", "day", "month"),
          ("is_month_new", "month", "month"))


# Ship the processor classes by value so Python workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_table(table: pa.Table) -> bytes:
    """A table as compressed Arrow data."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack_table(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def pack(columns: list) -> bytes:
    """Equally long columns as compressed Arrow data."""
    return pack_table(pa.table([pa.array(c, from_pandas=True) for c in columns], names=[str(i) for i in range(len(columns))]))


def unpack(state: tuple) -> pa.Table:
    """The columns of a packed state value."""
    return unpack_table(bytes(state[0]))


def pack_frame(frame: pd.DataFrame) -> tuple[bytes]:
    return (pack([frame[c] for c in frame]),)


def unpack_frames(state: tuple | None, columns: list[str]) -> list[pd.DataFrame]:
    """A packed state value as a frame; no frame for a missing one."""
    return [] if state is None else [unpack(state).rename_columns(columns).to_pandas()]


def _pack_groups(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row per visitor group, holding its rows as packed data."""
    table = pa.Table.from_batches(rows).sort_by("visitor_group").combine_chunks()
    counts = table["visitor_group"].combine_chunks().value_counts()
    groups, sizes = counts.field("values"), counts.field("counts").to_pylist()
    table, packed, start = table.drop_columns("visitor_group"), [], 0
    for size in sizes:
        packed.append(pack_table(table.slice(start, size)))
        start += size
    return pa.RecordBatch.from_arrays([groups, pa.array(packed, pa.binary())], ["visitor_group", "packed"])


def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows by visitor group, a bounded number at a time."""
    held = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= PACKED_ROWS or sum(b.nbytes for b in held) >= PACKED_BYTES:
            yield _pack_groups(held)
            held = []
    if held:
        yield _pack_groups(held)


def unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed clicks as rows again, with the time of the visit before each."""
    for batch in batches:
        for packed, before in zip(batch.column("packed"), batch.column("before")):
            table = unpack_table(packed.as_buffer())
            visits = unpack_table(before.as_buffer())[0].cast(pa.int64()) if before.is_valid else pa.nulls(len(table), pa.int64())
            yield from table.append_column("prev_ms", visits).combine_chunks().to_batches()


def packed_by_group(rows: DataFrame) -> GroupedData:
    """Rows with a ``visitor_group``, packed for the stateful operator."""
    return rows.mapInArrow(pack_rows, "visitor_group int, packed binary").groupBy("visitor_group")


class LastVisits(StatefulProcessor):
    """Adds the time of the visitor's previous click in arrival order."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._visits = handle.getValueState("last_visits", "packed BINARY")

    def _add(self, visits: pd.DataFrame) -> pd.DataFrame:
        """Take visits, in order, into the state; return the times before them, by the visits' index."""
        seen = pd.concat([*unpack_frames(self._visits.get(), [*VISITOR, "ms"]), visits])
        visitor = seen.groupby(VISITOR, dropna=False, sort=False)
        before = visitor["ms"].shift().astype("Int64").iloc[len(seen) - len(visits):]
        self._visits.update(pack_frame(seen[~seen.duplicated(VISITOR, keep="last")]))
        return before

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        packed = [p for frame in rows for p in frame["packed"]]
        if key[0] < 0:
            for p in packed:
                yield pd.DataFrame({"packed": [p], "before": [None]})
            return
        tables = [unpack_table(p).select(["seq", *VISITOR, "ms"]) for p in packed]
        clicks = pa.concat_tables(tables).to_pandas()
        before = self._add(clicks.sort_values("seq", kind="stable")[[*VISITOR, "ms"]]).sort_index().array
        start = 0
        for p, table in zip(packed, tables):
            yield pd.DataFrame({"packed": [p], "before": [pack([before[start:start + len(table)]])]})
            start += len(table)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        for packed in initialState["packed"]:
            self._add(unpack_table(packed).to_pandas())

    def close(self) -> None:
        pass


class FirstVisits(StatefulProcessor):
    """Adds exact first-visit flags, correcting flags given to clicks that turn out to be later ones."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._firsts = handle.getMapState("first_visits", "flag STRING, scope LONG", "packed BINARY")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        earliest = []
        for frame in rows:
            frame = frame.drop(columns="visitor_group")
            counts = frame.drop(columns=["hour", "day", "month", "ever"])
            yield counts.assign(**dict.fromkeys(FLAG_COLUMNS, int(key[0] < 0)))
            if key[0] >= 0:
                earliest.append(frame.sort_values(["ms", "seq"], kind="stable").drop_duplicates([*VISITOR, "hour"])
                                [[*CLICK, "hour", "day", "month", "ever"]])
        if earliest:
            names = dict.fromkeys(c for c in counts.columns if c not in CLICK)
            for changes in self._settle(pd.concat(earliest, ignore_index=True)):
                yield changes.assign(**{**names, "hits": 0})[[*counts.columns, *FLAG_COLUMNS]]

    def _settle(self, clicks: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Take earlier clicks into the state; return every click whose flags change, with the change."""
        given = pd.DataFrame(0, index=clicks.index, columns=FLAG_COLUMNS, dtype="int8")
        for flag, period, scope in GRAINS:
            visit = [*VISITOR, period]
            columns = [*visit, *CLICK[len(VISITOR):]]
            for part, found in clicks.groupby(scope):
                stored = unpack_frames(self._firsts.getValue((flag, part)), columns)
                visits = pd.concat([*(f.set_index(-1 - f.index) for f in stored), found[columns]])
                visits = visits.sort_values(["ms", "seq"], kind="stable")
                first, new = ~visits.duplicated(visit), visits.index >= 0
                if not (first & new).any():
                    continue
                self._firsts.updateValue((flag, part), pack_frame(visits[first][columns]))
                given.loc[visits.index[first & new], flag] = 1
                taken = visits[~first & ~new][CLICK]
                if len(taken):
                    yield taken.assign(**{f: -int(f == flag) for f in FLAG_COLUMNS})
        changed = given.any(axis=1)
        yield clicks[changed][CLICK].join(given[changed])

    def close(self) -> None:
        pass


class PackedFirstVisits(FirstVisits):
    """First visits of clicks that arrive packed."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        clicks = (unpack_table(p).to_pandas().assign(visitor_group=key[0]) for frame in rows for p in frame["packed"])
        return super().handleInputRows(key, clicks, timerValues)


def history_state(history: DataFrame) -> DataFrame:
    """Stored history as (user_id, channel_id, hist_ms) for seeding the state.

    The visitor is read from the row's own columns when they rebuild its key,
    and otherwise from the key, split at the last colon.
    """
    split = r"(?s)^(.*):([^:]*)$"
    whole = F.coalesce(visitor_key() == F.col("row_key"), F.lit(False))
    part = lambda column, i: F.when(whole, F.col(column)).otherwise(F.regexp_extract("row_key", split, i)).alias(column)
    return (history_millis(history, "user_id", "channel_id").filter(F.col("row_key").contains(":"))
            .select(part("user_id", 1), part("channel_id", 2), "hist_ms")
            .filter(~is_blank("user_id")))


def _visitor_group(groups: int) -> Column:
    return F.pmod(F.xxhash64("user_id", "channel_id"), F.lit(groups)).cast("int").alias("visitor_group")


def flag_stream(parsed: DataFrame, history: DataFrame | None = None, order: str = "arrival",
                groups: int = VISITOR_GROUPS) -> DataFrame:
    """First-visit flags on a stream of parsed click messages (with ``area``), rejects included.

    The output has the carried columns, ``event_time``, the four flags, and what
    a rejects table needs.  ``groups`` belongs to the checkpoint: a stream goes on
    with the number it started with.  In event-time order every click comes out
    with its hits and no flags, and flags follow as rows without hits, 1 for a
    first visit and -1 for one that no longer is; sums over them are exact after
    every micro-batch.  ``history`` can seed the arrival order only, as it does
    not tell first visits.
    """
    if order not in ("arrival", "event_time"):
        raise ValueError(f"order must be 'arrival' or 'event_time', not {order!r}")
    if history is not None and order == "event_time":
        raise ValueError("stored last visits cannot seed flags in event-time order")
    stateless = F.col("reason").isNotNull() | is_blank("user_id")
    spread = (-1 - F.pmod(F.xxhash64("seq"), F.lit(STATELESS_GROUPS))).cast("int")
    ms = F.coalesce(F.unix_millis("event_time"), F.lit(0))
    keyed = parsed.select(
        F.when(stateless, spread).otherwise(_visitor_group(groups)).alias("visitor_group"), *CARRIED, ms.alias("ms"),
        F.coalesce("topic_partition", F.lit(0)).alias("topic_partition"),
        F.coalesce("topic_offset", F.lit(0)).alias("topic_offset"),
        "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))
    if order == "event_time":
        keyed = keyed.withColumns({"hour": F.floor(F.col("ms") / MS_PER_HOUR), "day": F.floor(F.col("ms") / MS_PER_DAY),
                                   "month": month_index(F.col("ms")).cast("long"), "ever": F.lit(0).cast("long")})
    columns = [c for c in keyed.columns if c not in ("visitor_group", "hour", "day", "month", "ever")]
    carried = [T.StructField(f.name, f.dataType) for f in keyed.select(*columns).schema]
    if order == "event_time":
        flagged = packed_by_group(keyed).transformWithStateInPandas(
            statefulProcessor=PackedFirstVisits(),
            outputStructType=T.StructType([*carried, *(T.StructField(f, T.IntegerType()) for f in FLAG_COLUMNS)]),
            outputMode="Append", timeMode="None")
        flags = FLAG_COLUMNS
    else:
        seeds = None if history is None else packed_by_group(history_state(history).select(
            _visitor_group(groups), "user_id", "channel_id", F.col("hist_ms").alias("ms")))
        flagged = packed_by_group(keyed).transformWithStateInPandas(
            statefulProcessor=LastVisits(), outputStructType="packed binary, before binary",
            outputMode="Append", timeMode="None", initialState=seeds)
        flagged = flagged.mapInArrow(unpack_rows, T.StructType([*carried, T.StructField("prev_ms", T.LongType())]))
        flags = flags_from_previous(F.col("ms"), F.col("prev_ms"))
    return flagged.select(*CARRIED, F.timestamp_millis("ms").alias("event_time"), *REJECTED, *flags)
