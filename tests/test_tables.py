"""Keyed-table maintenance: upserts, deletes, lookups and running totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators import totals, visitors
from shopstream.sources import bucketed


def test_stored_counts_of_any_width(spark):
    rows = spark.createDataFrame([(str(2**63 - 1),), (str(2**63),), (" 12 ",), ("x",), (None,)], "n string")
    assert [r[0] for r in rows.select(totals.whole_count(F.col("n"))).collect()] == [2**63 - 1, 0, 12, 0, 0]


def test_upsert_sets_given_cells_and_keeps_others(spark):
    target = spark.createDataFrame([("a", "1", "x"), ("b", "2", "y"), (None, "3", "z")],
                                   "k string, v1 string, v2 string")
    updates = spark.createDataFrame([("a", "10", None), ("c", "30", "w"), (None, None, "zz")],
                                    "k string, v1 string, v2 string")
    got = {r.k: (r.v1, r.v2) for r in totals.upsert_rows(target, updates, ["k"]).collect()}
    assert got == {"a": ("10", "x"), "b": ("2", "y"), "c": ("30", "w"), None: ("3", "zz")}


def test_delete_removes_whole_rows(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    doomed = spark.createDataFrame([("b",), ("b",), ("zz",)], "k string")
    assert sorted(r.k for r in totals.delete_rows(target, doomed, ["k"]).collect()) == ["a", "c"]


def test_lookup_defaults_to_empty_text(spark):
    probe = spark.createDataFrame([("a",), ("b",)], "k string")
    table = spark.createDataFrame([("a", "7"), ("b", None)], "k string, cell string")
    got = {r.k: r.cell for r in totals.lookup(probe, table, ["k"], "cell").collect()}
    assert got == {"a": "7", "b": ""}


def test_accumulate_reads_counts_as_whole_numbers(spark):
    stored = spark.createDataFrame([
        ("channel_pvuv", "1:2026030110", "1", "2026030110", None, None, " 5 ", "x", None, None),
        ("channel_realhot", "1", "1", None, None, "", None, None, None, None),
        ("channel_area", "2:20260301:a", "2", "20260301", "a", None, "1", "1", "1", "0"),
    ], schemas.METRIC_TOTALS)
    new = spark.createDataFrame([
        ("channel_pvuv", "1", "2026030110", None, "hour", None, 2, 1, 1, 0),
        ("channel_realhot", "1", None, None, None, 4, None, None, None, None),
        ("channel_browser", "3", "202603", "b", "month", None, 1, 1, 1, 0),
    ], "report string, channel_id string, period string, dimension string, grain string, "
       "visited bigint, pv bigint, uv bigint, new_count bigint, old_count bigint")
    got = {(r.report, r.channel_id): (r.visited, r.pv, r.uv, r.new_count, r.old_count)
           for r in totals.accumulate_totals(stored, new).collect()}
    assert got[("channel_pvuv", "1")] == (None, 7, 1, None, None)
    assert got[("channel_realhot", "1")] == (4, None, None, None, None)
    assert got[("channel_area", "2")] == (None, 1, 1, 1, 0)
    assert got[("channel_browser", "3")] == (None, 1, 1, 1, 0)


def test_bucketed_history_is_not_shuffled(spark, tmp_path):
    """Lookups and refreshes move the new rows only, also in a session that did not write the table."""
    path = str(tmp_path / "it's bucketed")
    rows = [(f"{i}:1", str(i), "1", str(i)) for i in range(500)]
    bucketed.write_bucketed(spark.createDataFrame(rows, schemas.USER_HISTORY), path, "row_key", 8)
    for session in (spark, spark.newSession()):
        session.sql(f"DROP TABLE {bucketed._table_name(path)}")  # the files stay
        history = bucketed.read_bucketed(session, path, schemas.USER_HISTORY, "row_key", 8)
        clicks = session.createDataFrame([(1, "7", "1"), (2, "x", "1"), (3, None, "1")], "seq long, user_id string, channel_id string")
        found = visitors.history_lookup(clicks, history)
        assert {r.seq: r.last_visited_time for r in found.collect()} == {1: "7", 2: "", 3: ""}
        new = session.createDataFrame([("7:1", "7", "1", 99)], "row_key string, user_id string, channel_id string, last_visited_ms long")
        refreshed = visitors.refresh_history(history, new)
        assert refreshed.count() == 500 and refreshed.filter("row_key = '7:1'").first().last_visited_time == "99"
        for plan in (found, refreshed):
            text = plan._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
            assert text.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in text
