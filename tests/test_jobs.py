"""Batch jobs write their tables, and incremental loads add up to one load."""

from __future__ import annotations

import os
import tempfile

import pytest
from builders import click_log, click_message, ms
from compare import assert_same
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators import clicks, month_totals, totals, traffic, visitors
from shopstream.plans import clicks_sql, jobs, mirror_sql
from shopstream.sources.topics import click_topic, read_table


def test_click_backfill_writes_reports_rejects_history(spark, sf_small):
    out = tempfile.mkdtemp(prefix="backfill-")
    written = jobs.run_click_backfill(spark, sf_small, out)
    reports = spark.read.parquet(written["reports"])
    assert {r.report for r in reports.select("report").distinct().collect()} == set(traffic.REPORTS)
    assert_same(reports.select(*traffic.LONG_COLUMNS), clicks_sql.CLICK_METRICS_BACKFILL_SQL, sf_small)
    assert_same(spark.read.parquet(written["click_rejects"]), clicks_sql.CLICK_REJECTS_SQL, sf_small)
    assert_same(spark.read.parquet(written["user_history"]), clicks_sql.USER_HISTORY_REFRESH_SQL, sf_small)
    target = os.path.join(out, "totals")
    months = jobs.run_metric_totals(spark, sf_small, written["reports"], target)
    kept = [*totals.TOTALS_COLUMNS]
    assert_same(month_totals.month_totals(spark, target).select(kept), clicks_sql.METRIC_TOTALS_ACCUMULATE_SQL, sf_small)
    # a second load of one month's reports reads and writes that month only, and can be repeated
    month = max(m for m in months if m != "all")
    some = os.path.join(out, "one-month")
    reports.filter(F.left("period", F.lit(6)) == month).write.parquet(some)
    before = {r[:4]: r[4:] for r in month_totals.month_totals(spark, target).select(kept).collect()}
    for _ in range(2):
        assert jobs.run_metric_totals(spark, sf_small, some, target, load=1) == [month]
    assert [d for d in os.listdir(os.path.join(target, "version=1")) if "=" in d] == [f"month={month}"]
    after = {r[:4]: r[4:] for r in month_totals.month_totals(spark, target).select(kept).collect()}
    added = {r[:4]: r[4:] for r in spark.read.parquet(some).select(kept).collect()}
    assert set(after) == set(before)
    for key, counts in after.items():
        more = added.get(key, [None] * 5)
        assert list(counts) == [None if b is None else b + (m or 0) for b, m in zip(before[key], more)]


def test_totals_never_written_over_their_input(spark, sf_small):
    with pytest.raises(ValueError):
        jobs.run_metric_totals(spark, sf_small, sf_small,
                               os.path.join(sf_small, "metric_totals.parquet"))


def test_change_to_payment_job(spark, sf_small):
    out = tempfile.mkdtemp(prefix="payments-")
    written = jobs.run_change_to_payment(spark, sf_small, out)
    mirror = spark.read.schema(schemas.MIRROR_ROWS).parquet(written["mirror"])
    assert_same(mirror.select("table_name", "row_key", "cells"), mirror_sql.MIRROR_MERGE_BASE_SQL, sf_small)
    assert os.path.isdir(os.path.join(written["mirror"], "table_name=mysql.mall.orders"))
    assert_same(spark.read.parquet(written["change_rejects"]), mirror_sql.CHANGE_REJECTS_SQL, sf_small)
    assert_same(spark.read.parquet(written["analysis_payment"]),
                mirror_sql.CHANGE_TO_PAYMENT_REPORT_SQL, sf_small)


def test_publish_jobs_land_topic_folders(spark, sf_small):
    out = tempfile.mkdtemp(prefix="publish-")
    jobs.publish_collector_requests(spark, sf_small, os.path.join(out, "clicks"))
    published = spark.read.parquet(os.path.join(out, "clicks"))
    assert published.filter(F.col("key").isNotNull()).count() == 0
    assert published.count() == spark.read.parquet(
        os.path.join(sf_small, "collector_requests.parquet")).filter("length(body) > 0").count()
    jobs.publish_binlog(spark, sf_small, os.path.join(out, "changes"))
    keyed = spark.read.parquet(os.path.join(out, "changes"))
    assert keyed.filter(F.col("key").isNull()).count() == 0


def test_click_log_in_two_loads_matches_sql(spark, sf_small):
    assert_same(jobs.click_metrics_incremental(spark, sf_small), clicks_sql.METRIC_TOTALS_ACCUMULATE_SQL, sf_small)


def test_visitor_without_channel_stays_known(spark):
    """A second load takes visits without a channel from the first one's own table."""
    work = tempfile.mkdtemp(prefix="no-channel-")
    history, stored = os.path.join(work, "history"), os.path.join(work, "totals")
    spark.createDataFrame([], schemas.USER_HISTORY).write.parquet(history)
    spark.createDataFrame([], schemas.METRIC_TOTALS).write.parquet(stored)
    tables = {"user_history": history, "metric_totals": stored}
    for seq in (1, 2, 3):
        topic = click_topic(click_log(spark, [(seq, click_message("u", None, ms("2026-03-01 10:00") + seq))]))
        tables = jobs.load_clicks(spark, topic, tables, os.path.join(work, f"load-{seq}"))
    pvuv = totals.stored_totals(totals.read_totals(spark, tables["metric_totals"])).filter("report = 'channel_pvuv'")
    assert {(r.pv, r.uv) for r in pvuv.collect()} == {(3, 1)}


def test_load_never_writes_over_its_input(spark):
    with pytest.raises(ValueError):
        jobs.run_click_increment(spark, "/data/clicks", "/data/d1/user_history", "/data/d1/metric_totals", "/data/d1")


def test_two_loads_equal_one(spark, sf_small):
    """Clicks loaded in two parts by seq, continuing history and totals, equal one load."""
    landed = read_table(spark, os.path.join(sf_small, "click_log.parquet"), schemas.CLICK_LOG)
    history = read_table(spark, os.path.join(sf_small, "user_history.parquet"), schemas.USER_HISTORY)
    stored = totals.read_totals(spark, os.path.join(sf_small, "metric_totals.parquet"))
    cut = landed.approxQuantile("msg_seq", [0.5], 0.0)[0]

    def load(part, hist, running):
        decoded = clicks.decode_clicks(click_topic(part))
        flagged = visitors.visitor_flags(decoded, history=hist)
        new_totals = totals.accumulate_totals(running, traffic.all_reports(flagged))
        new_hist = visitors.refresh_history(hist, visitors.visitor_history(decoded))
        return new_totals, new_hist

    def as_stored(df):
        # write running totals back in the stored text form
        return df.select(*[F.col(c).cast("string").alias(c) if c in traffic.ALL_MEASURES else F.col(c)
                           for c in df.columns], F.lit(None).cast("string").alias("row_key")) \
                 .select(*schemas.METRIC_TOTALS.fieldNames())

    first_totals, first_hist = load(landed.filter(F.col("msg_seq") <= cut), history, stored)
    scratch = tempfile.mkdtemp(prefix="two-loads-")
    first_hist.write.parquet(os.path.join(scratch, "hist"))
    as_stored(first_totals).write.parquet(os.path.join(scratch, "totals"))
    second, _ = load(landed.filter(F.col("msg_seq") > cut),
                     spark.read.schema(schemas.USER_HISTORY).parquet(os.path.join(scratch, "hist")),
                     spark.read.schema(schemas.METRIC_TOTALS).parquet(os.path.join(scratch, "totals")))
    once, _ = load(landed, history, stored)
    cols = totals.TOTALS_COLUMNS
    assert sorted(map(tuple, second.select(*cols).collect()), key=str) == \
        sorted(map(tuple, once.select(*cols).collect()), key=str)


def test_incremental_job_two_loads_equal_one(spark, sf_small):
    """The increment job run twice on a seq split writes the totals of one run."""
    landed = read_table(spark, os.path.join(sf_small, "click_log.parquet"), schemas.CLICK_LOG)
    cut = landed.approxQuantile("msg_seq", [0.5], 0.0)[0]
    scratch = tempfile.mkdtemp(prefix="increments-")
    for name, part in (("first", landed.filter(F.col("msg_seq") <= cut)),
                       ("second", landed.filter(F.col("msg_seq") > cut)),
                       ("all", landed)):
        part.write.parquet(os.path.join(scratch, "clicks-" + name))
    history = os.path.join(sf_small, "user_history.parquet")
    stored = os.path.join(sf_small, "metric_totals.parquet")
    first = jobs.run_click_increment(spark, os.path.join(scratch, "clicks-first"), history, stored,
                                     os.path.join(scratch, "out-first"))
    second = jobs.run_click_increment(spark, os.path.join(scratch, "clicks-second"),
                                      first["user_history"], first["metric_totals"],
                                      os.path.join(scratch, "out-second"))
    once = jobs.run_click_increment(spark, os.path.join(scratch, "clicks-all"), history, stored,
                                    os.path.join(scratch, "out-once"))
    cols = totals.TOTALS_COLUMNS

    def read(path):
        return sorted(map(tuple, spark.read.parquet(path).select(*cols).collect()), key=str)

    assert read(second["metric_totals"]) == read(once["metric_totals"])
    assert sorted(map(tuple, spark.read.parquet(second["user_history"]).collect()), key=str) == \
        sorted(map(tuple, spark.read.parquet(once["user_history"]).collect()), key=str)


def test_month_sums_are_hashed_and_keep_the_grain(spark):
    figures = spark.createDataFrame(
        [("channel_pvuv", "1", "20260301", None, g, None, 2, 1, None, None, "202603") for g in ("day", None)],
        month_totals.SCHEMA.replace("version bigint, ", ""))
    summed = month_totals.sum_by_month(figures)
    assert "SortAggregate" not in summed._jdf.queryExecution().executedPlan().toString()
    assert [(r.grain, r.pv, r.uv, r.visited) for r in summed.collect()] == [("day", 4, 2, None)]


def test_newest_totals_of_each_month_are_read_alone(spark):
    root = tempfile.mkdtemp(prefix="month-totals-")
    figures = spark.createDataFrame(
        [("channel_pvuv", "1", period, None, "hour", None, 2, 1, None, None) for period in ("2026030110", "2026040110", "x%/é {1", None)],
        month_totals.SCHEMA.replace(", version bigint, month string", ""))
    month_totals.start_totals(root, figures)
    assert month_totals.add_to_totals(spark, root, figures.filter("period = '2026030110'"), 0) == ["202603"]
    current = month_totals.month_totals(spark, root)
    assert current._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {r.period: r.pv for r in current.collect()} == {"2026030110": 4, "2026040110": 2, "x%/é {1": 2, None: 2}
    assert {r.pv for r in month_totals.month_totals(spark, root, through=month_totals.START).collect()} == {2}
    assert month_totals.month_totals(spark, root, months=["202605"]).count() == 0
