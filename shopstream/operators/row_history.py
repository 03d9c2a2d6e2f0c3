"""Every version a mirrored row went through, with all its cells.

An event is a step that may delete a row's cells and then writes some.  Steps
are sorted by row and log position, and one pass over them keeps only the cells
of the row at hand, so memory doesn't grow with the number of versions.  The
steps of a row with very many events are cut into ranges of the log.  The net
effect of a range is a step too, so the cells at the start of each range follow
from the few net steps before it, and all ranges are then scanned side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import stage_table

ROW = ["table_name", "row_key"]
PLACE = ["file_no", "log_offset", "execute_ms"]
STARTS, ENDS = ["from_file_no", "from_log_offset", "from_ms"], ["to_file_no", "to_log_offset", "to_ms"]
HISTORY_COLUMNS = [*ROW, "version", *STARTS, *ENDS, "cells"]
HOT_EVENTS = 1_000_000

# What a step stands for: cells known before the range, a stored row, an event.
CARRIED, STORED, EVENT = 0, 1, 2
WRITES = "array<struct<name:string,value:string>>"
STEP = f"table_name string, row_key string, part int, kind int, deletes boolean, writes {WRITES}"
CHANGE = ("table_name string, row_key string, part int, change int, version bigint, last boolean, "
          + ", ".join(f"{name} bigint" for name in STARTS + ENDS) + ", cells map<string,string>")

_ARROW = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(),
          "map<string,string>": pa.map_(pa.string(), pa.string()),
          WRITES: pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))}


def _apply(cells: dict, step: dict) -> dict:
    return ({} if step["deletes"] else cells) | {w["name"]: w["value"] for w in step["writes"]}


def _step(row: tuple, part: int, kind: int, deletes: bool, cells: dict) -> dict:
    return {"table_name": row[0], "row_key": row[1], "part": part, "kind": kind, "deletes": deletes,
            "writes": [{"name": n, "value": v} for n, v in cells.items()]}


def net_steps(steps: Iterator[dict]) -> Iterator[dict]:
    """One step per part of a row, with the effect of all its steps."""
    for (*row, part), group in groupby(steps, lambda s: (s["table_name"], s["row_key"], s["part"])):
        deletes, cells = False, {}
        for step in group:
            deletes, cells = deletes or step["deletes"], _apply(cells, step)
        yield _step(row, part, EVENT, deletes, cells)


def carried_steps(nets: Iterator[dict]) -> Iterator[dict]:
    """The cells a row holds before each of its parts."""
    for row, group in groupby(nets, lambda s: (s["table_name"], s["row_key"])):
        cells: dict = {}
        for net in group:
            yield _step(row, net["part"], CARRIED, False, cells)
            cells = _apply(cells, net)


def changes_of_cells(steps: Iterator[dict]) -> Iterator[dict]:
    """The steps that change a row's cells, each with all cells after it and the step that ends them."""
    for (table, key, part), group in groupby(steps, lambda s: (s["table_name"], s["row_key"], s["part"])):
        cells: dict = {}
        change, number, version = None, 0, 0
        for step in group:
            before, cells = cells, _apply(cells, step)
            if step["kind"] == CARRIED or cells == before:
                continue
            place = [step[name] for name in PLACE]
            if change:
                yield change | dict(zip(ENDS, place)) | {"last": False}
            number, version = number + 1, version + bool(cells)
            change = {"table_name": table, "row_key": key, "part": part, "change": number, "version": version, "last": True,
                      **dict(zip(STARTS, place)), **dict.fromkeys(ENDS), "cells": list(cells.items())}
        if change:
            yield change


def _scan(steps: DataFrame, by: list[str], order: list[str], scan: Callable, schema: str) -> DataFrame:
    """Run ``scan`` over the steps of each group in order, as a stream of rows."""
    arrow = pa.schema([(name, _ARROW[kind]) for name, kind in (c.split(" ") for c in schema.split(", "))])

    def run(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for some in batched(scan(rows), 1000):
            yield pa.RecordBatch.from_pylist(list(some), arrow)

    return steps.repartition(*by).sortWithinPartitions(*by, *order).drop("seq").mapInArrow(run, schema)


def _join_parts(changes: DataFrame) -> DataFrame:
    """Number versions across the parts of a row and end a part's last version in a later part."""
    parts = changes.groupBy(*ROW, "part").agg(
        F.max("version").alias("versions"), F.min_by(F.struct(*STARTS), "change").alias("first"))
    by_part = Window.partitionBy(*ROW).orderBy("part")
    parts = parts.select(
        *ROW, "part", F.coalesce(F.sum("versions").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first").over(by_part).alias("next"))
    ends = [F.when(F.col("last"), F.col("next")[start]).otherwise(F.col(end)).alias(end) for start, end in zip(STARTS, ENDS)]
    return changes.join(parts, [*ROW, "part"]).select(
        *ROW, (F.col("version") + F.col("earlier")).alias("version"), *STARTS, *ends, "cells")


def row_history(changes: DataFrame, stored: DataFrame, hot_events: int = HOT_EVENTS) -> DataFrame:
    """Return one row per version of each mirrored row (``HISTORY_COLUMNS``).

    ``changes`` are decoded change events, in any order and with repeats;
    ``stored`` are mirrored rows from before them.  A version lasts while the
    row's cells stay the same.  Its start is null if it was stored, its end if
    it still holds.  Stored rows that no event names don't go through the scan.
    Rows with more than ``hot_events`` events are scanned in ranges of the log.
    """
    written = F.filter("columns", lambda c: c["name"].isNotNull() & c["value"].isNotNull()
                       & ((F.col("event_type") == "INSERT") | c["changed"]))
    written = F.transform(written, lambda c: F.struct(c["name"].alias("name"), c["value"].alias("value")))
    deletes = F.col("event_type") == "DELETE"
    events = stage_table(changes.select(
        F.concat(F.lit("mysql."), "db_name", F.lit("."), "table_name").alias("table_name"),
        F.get(F.col("columns"), 0)["value"].alias("row_key"), F.lit(0).alias("part"), F.lit(EVENT).alias("kind"),
        deletes.alias("deletes"), F.when(deletes, F.array()).otherwise(written).cast(WRITES).alias("writes"), *PLACE, "seq"),
        "row-events")
    named = stage_table(events.groupBy(*ROW).count(), "row-event-counts")
    hot = named.where(F.col("count") > hot_events)

    nothing = [F.lit(None).cast("bigint").alias(name) for name in PLACE]
    start = stored.join(named, ROW, "left_semi").select(
        *ROW, F.lit(0).alias("part"), F.lit(STORED).alias("kind"), F.lit(False).alias("deletes"),
        F.map_entries("cells").cast(WRITES).alias("writes"), *nothing)
    untouched = stored.where(F.size("cells") > 0).join(named, ROW, "left_anti").select(
        *ROW, F.lit(1).cast("bigint").alias("version"),
        *[F.lit(None).cast("bigint").alias(name) for name in STARTS + ENDS], "cells")

    log_order = ["file_no", "log_offset", "seq"]

    def scanned(steps: DataFrame) -> DataFrame:
        return _scan(steps, [*ROW, "part"], ["kind", *log_order], changes_of_cells, CHANGE)

    steps = events.unionByName(start, allowMissingColumns=True)
    if hot.isEmpty():
        versions = scanned(steps).select(*HISTORY_COLUMNS)
    else:
        ranges = stage_table(events.join(hot, ROW, "left_semi").repartitionByRange(*ROW, *log_order)
                             .withColumn("part", F.spark_partition_id()), "row-event-ranges")
        before_all = start.join(hot, ROW, "left_semi").withColumn("part", F.lit(-1))
        nets = _scan(ranges, [*ROW, "part"], log_order, net_steps, STEP)
        carried = _scan(nets.unionByName(before_all.drop(*PLACE)), ROW, ["part"], carried_steps, STEP)
        cut = ranges.unionByName(before_all, allowMissingColumns=True).unionByName(
            carried.where("part >= 0"), allowMissingColumns=True)
        versions = scanned(steps.join(hot, ROW, "left_anti")).select(*HISTORY_COLUMNS).unionByName(
            _join_parts(stage_table(scanned(cut), "row-range-changes")))
    return versions.where(F.size("cells") > 0).unionByName(untouched)
