"""Each batch job against its reference SQL (DuckDB) on the given tables."""

from __future__ import annotations

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from shopstream.plans import clicks, clicks_sql, mirror, mirror_sql

JSON_COLUMNS = {"collector_to_click_topic": ("value",), "binlog_to_change_topic": ("value",),
                "mirror_table_scan": ("json",)}

CLICK_JOBS = [
    "click_topic_read", "click_decode", "click_rejects", "click_replay_dedup", "click_widen",
    "collector_to_click_topic", "visitor_flags", "visitor_flags_event_time",
    "visitor_flags_with_history", "history_lookup", "visitor_history", "user_history_refresh",
    "channel_hits", "channel_pv_uv", "channel_freshness", "channel_freshness_hourly_old",
    "channel_area", "channel_network", "channel_browser", "channel_browser_event_time",
    "late_restamp", "window_channel_hits", "click_metrics_backfill", "metric_totals_accumulate",
    "window_report_deltas", "visitor_retention", "order_attribution",
]
MIRROR_JOBS = [
    "change_topic_read", "change_decode", "change_rejects", "change_mutations", "mirror_snapshot",
    "mirror_merge_base", "binlog_to_change_topic", "binlog_mirror_snapshot", "mirror_table_scan",
    "order_decode", "order_rejects", "payment_report", "change_to_payment_report",
    "category_sales_report", "mirror_drift", "visitor_erasure", "mirror_row_history",
]


@pytest.mark.parametrize("name", CLICK_JOBS)
def test_click_job_matches_sql(spark, sf_small, name):
    df = getattr(clicks, name)(spark, sf_small)
    assert_same(df, getattr(clicks_sql, name.upper() + "_SQL"), sf_small, JSON_COLUMNS.get(name, ()))


@pytest.mark.parametrize("name", MIRROR_JOBS)
def test_mirror_job_matches_sql(spark, sf_small, name):
    df = getattr(mirror, name)(spark, sf_small)
    assert_same(df, getattr(mirror_sql, name.upper() + "_SQL"), sf_small, JSON_COLUMNS.get(name, ()))


@pytest.mark.parametrize("name", ["visitor_retention", "order_attribution", "click_metrics_backfill", "window_report_deltas", "mirror_merge_base", "mirror_drift", "visitor_erasure", "mirror_row_history",
                                  "change_to_payment_report", "visitor_flags_with_history"])
def test_jobs_on_odd_tables(spark, odd, name):
    module, sql = (clicks, clicks_sql) if hasattr(clicks, name) else (mirror, mirror_sql)
    assert_same(getattr(module, name)(spark, odd), getattr(sql, name.upper() + "_SQL"), odd)


def test_approx_visitors_within_error(spark, sf_small):
    import duckdb  # exact distinct counts to measure the estimate against
    approx = {(r.channel_id, r.grain, r.period): r.visitors
              for r in clicks.approx_channel_uv(spark, sf_small).collect()}
    exact_sql = ("WITH " + clicks_sql.CLICKS_CTE + """
        , g AS (SELECT channel_id, user_id, 'hour' grain, hour period FROM wide WHERE NOT blank
                UNION ALL SELECT channel_id, user_id, 'day', day FROM wide WHERE NOT blank
                UNION ALL SELECT channel_id, user_id, 'month', month FROM wide WHERE NOT blank)
        SELECT channel_id, grain, period, count(DISTINCT user_id) FROM g GROUP BY ALL""")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW click_log AS SELECT * FROM read_parquet('{sf_small}/click_log.parquet')")
    exact = {(c, g, p): n for c, g, p, n in con.execute(exact_sql).fetchall()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        if n <= 20:
            assert abs(approx[key] - n) <= 1
        else:
            assert abs(approx[key] - n) <= 0.1 * n


def test_approx_visitors_per_dimension_within_error(spark, sf_small):
    approx = {(r.channel_id, r.dimension, r.day): r.visitors for r in
              clicks.approx_dimension_uv(spark, sf_small).filter("dimension_kind = 'browser'").collect()}
    wide = clicks.click_widen(spark, sf_small).filter(r"user_id IS NOT NULL AND NOT user_id RLIKE '^\\s*$'")
    exact = {(r.channel_id, r.browser, r.day): r.n for r in
             wide.groupBy("channel_id", "browser", "day").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[key] - n) <= max(1, 0.1 * n) for key, n in exact.items())
