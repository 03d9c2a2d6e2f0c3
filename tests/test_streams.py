"""Streams equal batch, across restarts and replayed micro-batches.

The inputs are built here and landed as several files so each file is one
micro-batch; a visitor's rows arrive unsorted inside a file.
"""

from __future__ import annotations

import os
import random
import tempfile
import time
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from builders import change_log, change_message, click_log, click_message
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators import clicks, traffic, visitors
from shopstream.operators.totals import accumulate_totals, read_totals, stored_totals
from shopstream.sources.topics import click_topic, stream_landed
from shopstream.streaming import click_stream, folds, live_windows, mirror_stream, visitor_state, windowed

BASE = 1_772_000_000_000
HOUR = 3_600_000
TOTALS = ["report", "channel_id", "period", "dimension", "visited", "pv", "uv", "new_count", "old_count"]


def land(df, folder, parts):
    """Write df into ``folder`` as ``parts`` files in msg_seq order, oldest first."""
    os.makedirs(folder, exist_ok=True)
    ordered = sorted(df.collect(), key=lambda r: r.msg_seq)
    size = (len(ordered) + parts - 1) // parts
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size][::-1]
        if not chunk:
            continue
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        df.sparkSession.createDataFrame(chunk, df.schema).toPandas().to_parquet(path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def sample_clicks(spark):
    rows = []
    seq = 0
    for hour in range(30):
        for user in ("u1", "u2", " ", "u3"):
            seq += 1
            late = HOUR * 5 if seq % 7 == 0 else 0
            rows.append((seq, click_message(user, str(1 + seq % 2), BASE + hour * HOUR * 7 - late,
                                            browser=("b1", "b2")[seq % 2])))
    rows.append((seq + 1, "not json"))
    return click_log(spark, rows)


def batch_totals(spark, landed, history, stored):
    decoded = clicks.decode_clicks(click_topic(landed))
    flagged = visitors.visitor_flags(decoded, history=history)
    return accumulate_totals(stored, traffic.all_reports(flagged))


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda row: [(x is None, str(x)) for x in row])


def test_click_metrics_stream_equals_batch_with_restart(spark):
    work = tempfile.mkdtemp(prefix="clickstream-")
    landed = sample_clicks(spark)
    history = spark.createDataFrame([("u1:1", "u1", "1", str(BASE - HOUR))], schemas.USER_HISTORY)
    stored = spark.createDataFrame([("channel_realhot", "1", "1", None, None, "5", None, None, None, None)],
                                   schemas.METRIC_TOTALS)
    land(landed.filter(F.col("msg_seq") <= 60), os.path.join(work, "landing"), 3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def run():
        stream = stream_landed(spark, os.path.join(work, "landing"), schemas.CLICK_LOG, 1)
        click_stream.run_click_metrics(spark, stream, out, ckpt, history=history, stored=stored).awaitTermination()

    run()
    fold = os.path.join(work, "fold")
    before_fold = rows_of(click_stream.click_totals(spark, stored, out), TOTALS)
    through = click_stream.fold_clicks(spark, stored, history, out, fold)
    folded = read_totals(spark, os.path.join(fold, click_stream.TOTALS))
    assert through == folds.folded_through(spark, fold) == 2
    assert rows_of(stored_totals(folded), TOTALS) == before_fold
    # forget the last finished micro-batch so the restart replays it, then land the rest
    commits = os.path.join(ckpt, "metrics", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    rest = landed.filter(F.col("msg_seq") > 60)
    rest_dir = os.path.join(work, "rest")
    land(rest, rest_dir, 2)
    for i, name in enumerate(sorted(os.listdir(rest_dir))):
        target = os.path.join(work, "landing", "late-" + name)
        os.replace(os.path.join(rest_dir, name), target)
        os.utime(target, (2_000_000 + i, 2_000_000 + i))
    run()

    expected_totals = rows_of(batch_totals(spark, landed, history, stored), TOTALS)
    assert rows_of(click_stream.click_totals(spark, stored, out), TOTALS) == expected_totals
    assert rows_of(click_stream.live_totals(spark, out), TOTALS) == expected_totals
    # the batch replayed after the fold counts once
    assert rows_of(click_stream.click_totals(spark, folded, out, after=through), TOTALS) == expected_totals
    chosen = rows_of(click_stream.click_totals(spark, folded, out, through, reports=["channel_area"]), TOTALS)
    assert chosen == [r for r in expected_totals if r[0] == "channel_area"]
    assert click_stream.stream_rejects(spark, out).count() == 1
    refreshed = {r.row_key: r.last_visited_time for r in
                 click_stream.current_history(spark, history, out).collect()}
    expected = {r.row_key: r.last_visited_time for r in visitors.refresh_history(
        history, visitors.visitor_history(clicks.decode_clicks(click_topic(landed)))).collect()}
    assert refreshed == expected
    folded_history = spark.read.schema(schemas.USER_HISTORY).parquet(os.path.join(fold, click_stream.HISTORY))
    assert {r.row_key: r.last_visited_time for r in
            click_stream.current_history(spark, folded_history, out, after=through).collect()} == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_first_visits_in_any_arrival_order(spark, seed):
    """After every micro-batch the live totals equal a batch run in event-time order over the clicks so far."""
    rng = random.Random(seed)
    rows = [(seq, click_message(rng.choice(["u1", "u2", "u3", " ", None]), rng.choice(["1", "2"]),
                                BASE + rng.randrange(0, 40 * 24) * HOUR + rng.randrange(3) * 60_000,
                                browser=rng.choice(["b1", "b2", None]))) for seq in range(1, 120)]
    rows = [*rows, *rng.sample(rows, 10), (500, "not json")]
    rng.shuffle(rows)
    work = tempfile.mkdtemp(prefix="eventstream-")
    out, landing = os.path.join(work, "out"), os.path.join(work, "landing")
    os.makedirs(landing)
    columns = ["report", "grain", *TOTALS[1:]]
    for part in range(3):
        log = click_log(spark, rows[part * 45:(part + 1) * 45])
        log.toPandas().to_parquet(os.path.join(landing, f"part-{part}.parquet"))
        stream = stream_landed(spark, landing, schemas.CLICK_LOG, 1)
        click_stream.run_click_metrics(spark, stream, out, os.path.join(work, "ckpt"), order="event_time",
                                       versions_kept=1).awaitTermination()
        so_far = clicks.decode_clicks(click_topic(click_log(spark, rows[:(part + 1) * 45])))
        expected = traffic.all_reports(visitors.visitor_flags(so_far, order="event_time"))
        assert rows_of(click_stream.live_totals(spark, out), columns) == rows_of(expected, columns)
    assert click_stream.stream_rejects(spark, out).count() == 1


def test_stored_visits_are_found_whatever_their_key_holds(spark):
    rows = [("a:b:c:1", "a:b", "c:1"), ("x\ny:2", "x\ny", "2"), ("u:3", "other", None), ("p:q:4", "p:q", None)]
    history = spark.createDataFrame([(*r, str(BASE)) for r in rows], schemas.USER_HISTORY)
    found = {(r.user_id, r.channel_id) for r in visitor_state.history_state(history).collect()}
    assert found == {("a:b", "c:1"), ("x\ny", "2"), ("u", "3"), ("p:q", "4")}


def test_visitor_flags_stream_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="flagstream-")
    landed = sample_clicks(spark)
    land(landed, os.path.join(work, "landing"), 4)
    stream = stream_landed(spark, os.path.join(work, "landing"), schemas.CLICK_LOG, 1)
    click_stream.run_visitor_flags(spark, stream, os.path.join(work, "out"),
                                   os.path.join(work, "ckpt")).awaitTermination()
    cols = ["seq", "user_id", "channel_id", "is_new", "is_hour_new", "is_day_new", "is_month_new"]
    batch = visitors.visitor_flags(clicks.decode_clicks(click_topic(landed)))
    assert rows_of(click_stream.flag_results(spark, os.path.join(work, "out")), cols) == rows_of(batch, cols)


def test_clicks_travel_packed_through_the_stateful_operator():
    """Rows to the operator grow with the groups, not with the clicks, and come out as they went in."""
    n = 9_000
    clicks_in = pa.table({"visitor_group": pa.array([i % 3 - 1 for i in range(n)], pa.int32()), "seq": range(n),
                          "user_id": ["hot" if i % 3 else None for i in range(n)], "channel_id": ["1"] * n, "ms": range(n)})
    packed = list(visitor_state.pack_rows(iter(clicks_in.to_batches(max_chunksize=1_000))))
    assert sorted(g for b in packed for g in b.column("visitor_group").to_pylist()) == [-1, 0, 1]

    class Stored:
        value = None

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    found = {}
    for group, data in ((g, d) for b in packed for g, d in zip(*(c.to_pylist() for c in b.columns))):
        processor = visitor_state.LastVisits()
        processor._visits = Stored()
        out = [pa.RecordBatch.from_pylist(f.to_dict("records"), pa.schema({"packed": pa.binary(), "before": pa.binary()}))
               for f in processor.handleInputRows((group,), iter([pd.DataFrame({"packed": [data]})]), None)]
        found |= {r["seq"]: r for b in visitor_state.unpack_rows(iter(out)) for r in b.to_pylist()}
    expected = clicks_in.drop_columns("visitor_group").to_pylist()
    assert [found[i] for i in range(n)] == [
        {**r, "prev_ms": r["ms"] - 3 if i % 3 and i > 2 else None} for i, r in enumerate(expected)]


def test_small_micro_batches_are_written_as_few_files(spark):
    """The number of files follows the data and not the shuffle partitions."""
    work = tempfile.mkdtemp(prefix="fewfiles-")
    land(sample_clicks(spark), os.path.join(work, "landing"), 1)
    out, before = os.path.join(work, "out"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        stream = stream_landed(spark, os.path.join(work, "landing"), schemas.CLICK_LOG, 1)
        click_stream.run_click_metrics(spark, stream, out, os.path.join(work, "ckpt")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    files = os.listdir(os.path.join(out, click_stream.REPORT_DELTAS, "batch_id=0"))
    assert len([f for f in files if f.endswith(".parquet")]) == 1


def test_last_finished_batch_is_found_without_opening_marks(spark):
    out = tempfile.mkdtemp(prefix="marks-")
    for batch in (2, 10, 9):
        folds.mark_finished(spark, out, batch)
    for folder, _, names in os.walk(out):
        for name in names:
            if name.endswith(".parquet"):
                open(os.path.join(folder, name), "w").close()  # an empty file, which cannot be read as Parquet
    assert folds.last_finished(spark, out) == 10


def test_watermark_drops_rows_behind_it(spark):
    work = tempfile.mkdtemp(prefix="watermark-")
    rows = [(1, click_message("u", "1", BASE)), (2, click_message("u", "1", BASE + 10_000)),
            (3, click_message("u", "1", BASE + 14_000)), (4, click_message("u", "1", BASE, hits=7)),
            (5, click_message("u", "1", BASE + 20_000))]
    land(click_log(spark, rows), os.path.join(work, "landing"), 5)
    stream = stream_landed(spark, os.path.join(work, "landing"), schemas.CLICK_LOG, 1)
    windowed.run_watermark_windows(spark, stream, os.path.join(work, "out"),
                                   os.path.join(work, "ckpt")).awaitTermination()
    got = {(r.window_start.timestamp() * 1000 - BASE, r.hits)
           for r in windowed.window_results(spark, os.path.join(work, "out")).collect()}
    # row 4 arrives after the watermark passed the window of row 1, and is dropped
    assert (-(BASE % 3000), 1) in got
    assert all(h == 1 for _, h in got)


def test_windows_of_a_silent_channel_close_without_later_data(spark):
    work = tempfile.mkdtemp(prefix="livewindows-")
    start = BASE - BASE % 3_000
    rows = [(1, click_message("u", "1", start + 100)), (2, click_message("u", "1", start + 2_900, hits=2)),
            (3, click_message("u", "1", start + 9_000)), (4, click_message("u", "2", start + 50))]
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    land(click_log(spark, rows), landing, 1)
    stream = stream_landed(spark, landing, schemas.CLICK_LOG, 1)
    query = live_windows.run_live_windows(spark, stream, out, os.path.join(work, "ckpt"), idle_ms=3_000)
    found, until = [], time.time() + 90
    try:
        while len(found) < 3 and time.time() < until and query.isActive:
            time.sleep(1)
            if query.lastProgress:
                found = [(r.channel_id, r.window_start.timestamp() * 1000 - start, r.hits)
                         for r in live_windows.live_windows(spark, out).collect()]
    finally:
        query.stop()
    assert sorted(found) == [("1", 0, 3), ("1", 9_000, 1), ("2", 0, 1)]


def test_first_visits_of_many_visitors_need_little_memory():
    """A group's visits are handled as whole columns, not as one object per click."""
    class Stored(dict):
        getValue, updateValue = dict.get, dict.__setitem__

    n = 20_000
    clicks_in = pd.DataFrame({
        "visitor_group": 1, "seq": range(n), "hits": 1, "user_id": [f"u{i}" for i in range(n)], "channel_id": "1",
        "browser": "b", "network": "n", "area": "a", "ms": range(n), "hour": 0, "day": 0, "month": 0, "ever": 0})
    processor = visitor_state.FirstVisits()
    processor._firsts = Stored()
    tracemalloc.start()
    try:
        new = sum(int(frame["is_new"].sum()) for frame in processor.handleInputRows((1,), iter([clicks_in]), None))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert new == n
    assert peak < 1_200 * n


def test_mirror_stream_holds_the_text_of_rejects_only(spark):
    landed = change_log(spark, [(1, change_message(1, 4, "INSERT", [("id", "1", True)])), (2, "not json")])
    kept = {r.seq: (r.reason, r.value) for r in mirror_stream.parsed_changes(landed).collect()}
    assert kept == {1: (None, None), 2: ("not_json", "not json")}
