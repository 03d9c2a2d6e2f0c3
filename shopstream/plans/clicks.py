"""Click jobs over a folder of landed tables.

Each function takes a session and the folder holding ``click_log.parquet``
(and, where needed, ``user_history.parquet`` and ``metric_totals.parquet``)
and returns a DataFrame; nothing is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions.columns import filter_computed
from shopstream.operators import clicks as ops
from shopstream.operators import attribution, orders, retention, traffic, visitors, windows
from shopstream.operators.totals import accumulate_totals, read_totals
from shopstream.session import stage_table, table_path
from shopstream.sources.connectors import preview
from shopstream.sources.topics import read_click_topic, read_table


def click_topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed click topic in its fixed shape, every landed row once."""
    return read_click_topic(spark, table_path(tables_dir, "click_log"))


def decoded_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decode_clicks(click_topic_read(spark, tables_dir))


VISIT_COLUMNS = ["seq", "user_id", "channel_id", "event_time"]
REPORT_COLUMNS = VISIT_COLUMNS + ["hits", "area", "network", "browser"]


def staged_clicks(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The named columns of decoded clicks, written once to the checkpoint folder.

    Visitor flags and restamping read the clicks twice; staging parses the
    JSON once for both.  Columns can also be ``area`` and ``topic_partition``.
    """
    parsed = ops.parse_click_messages(click_topic_read(spark, tables_dir))
    valid = traffic.with_area(filter_computed(parsed, F.col("reason").isNull()))
    return stage_table(valid.select(*columns), "decoded-clicks")


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "user_history"), schemas.USER_HISTORY)


def click_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_clicks(spark, tables_dir)


def click_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.click_rejects(click_topic_read(spark, tables_dir))


def click_replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = read_table(spark, table_path(tables_dir, "click_log"), schemas.CLICK_LOG)
    return ops.dedup_redeliveries(landed)


def click_widen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.widen_clicks(decoded_clicks(spark, tables_dir))


def _flag_output(flagged: DataFrame) -> DataFrame:
    return flagged.select("seq", "user_id", "channel_id", "event_time", *visitors.FLAG_COLUMNS)


def visitor_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-visit flags in arrival order, with no stored history."""
    return _flag_output(visitors.visitor_flags(staged_clicks(spark, tables_dir, VISIT_COLUMNS)))


def visitor_flags_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-visit flags in event-time order (exact even with late clicks)."""
    return _flag_output(visitors.visitor_flags(staged_clicks(spark, tables_dir, VISIT_COLUMNS),
                                               order="event_time"))


def visitor_flags_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-visit flags continuing from the stored last visits."""
    flagged = visitors.visitor_flags(staged_clicks(spark, tables_dir, VISIT_COLUMNS),
                                     history=user_history(spark, tables_dir))
    return _flag_output(flagged)


def history_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.history_lookup(decoded_clicks(spark, tables_dir),
                                   user_history(spark, tables_dir))


def visitor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.visitor_history(decoded_clicks(spark, tables_dir))


def user_history_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    last = visitors.visitor_history(decoded_clicks(spark, tables_dir))
    return visitors.refresh_history(user_history(spark, tables_dir), last)


def _flagged(spark: SparkSession, tables_dir: str, *dimensions: str, order: str = "arrival") -> DataFrame:
    clicks = staged_clicks(spark, tables_dir, [*VISIT_COLUMNS, "hits", *dimensions])
    return visitors.visitor_flags(clicks, order=order)


def channel_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.channel_hits(decoded_clicks(spark, tables_dir))


def channel_pv_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.channel_pv_uv(_flagged(spark, tables_dir))


def channel_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.channel_freshness(_flagged(spark, tables_dir))


def channel_freshness_hourly_old(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.channel_freshness(_flagged(spark, tables_dir), hourly_old_only=True)


def channel_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.dimension_report(_flagged(spark, tables_dir, "area"), "area")


def channel_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.dimension_report(_flagged(spark, tables_dir, "network"), "network")


def channel_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.dimension_report(_flagged(spark, tables_dir, "browser"), "browser")


def channel_browser_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.dimension_report(_flagged(spark, tables_dir, "browser", order="event_time"), "browser")


def approx_channel_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_channel_visitors(decoded_clicks(spark, tables_dir))


def approx_dimension_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_dimension_visitors(decoded_clicks(spark, tables_dir))


def late_restamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.restamp_late(staged_clicks(spark, tables_dir, ["seq", "topic_partition", "event_time"]))


def window_channel_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = staged_clicks(spark, tables_dir, ["seq", "topic_partition", "event_time", "channel_id", "hits"])
    return windows.tumbling_hits(windows.restamp_late(clicks, keep=["channel_id", "hits"]))


def window_report_deltas(spark: SparkSession, tables_dir: str, reports: list[str] | None = None) -> DataFrame:
    """What each channel report gains in every 3-second window of restamped time."""
    clicks = staged_clicks(spark, tables_dir, ["topic_partition", *REPORT_COLUMNS])
    kept = [c for c in REPORT_COLUMNS if c not in ("seq", "event_time")]
    restamped = stage_table(windows.restamp_late(clicks, keep=kept), "restamped-clicks")
    flagged = visitors.visitor_flags(restamped, history=user_history(spark, tables_dir))
    return windows.tumbling_reports(flagged, reports)


def collector_to_click_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, table_path(tables_dir, "collector_requests"),
                          schemas.COLLECTOR_REQUESTS)
    return ops.wrap_requests(requests)


def click_metrics_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six reports in long form, flags continuing from stored history."""
    flagged = visitors.visitor_flags(staged_clicks(spark, tables_dir, REPORT_COLUMNS),
                                     history=user_history(spark, tables_dir))
    return traffic.all_reports(flagged)


def metric_totals_accumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored report totals plus the figures of this load."""
    stored = read_totals(spark, table_path(tables_dir, "metric_totals"))
    new = click_metrics_backfill(spark, tables_dir)
    return accumulate_totals(stored, new)


def report_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Print and return the first rows of the channel-browser report by key."""
    report = channel_browser(spark, tables_dir)
    return preview(report, n, order_by=["channel_id", "browser", "grain", "period"])


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen on a channel in each day or month, how many return in each later one."""
    return retention.visitor_retention(decoded_clicks(spark, tables_dir))


def order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid amount and orders per traffic source and channel of the buyer's last click before payment."""
    mirror = read_table(spark, table_path(tables_dir, "mirror_rows"), schemas.MIRROR_ROWS)
    seen = stage_table(decoded_clicks(spark, tables_dir).select(*VISIT_COLUMNS, "source"), "sourced-clicks")
    credited = attribution.credit_last_click(orders.decode_orders(mirror), seen)
    return orders.payment_summary(credited, by=("source", "channel_id"))
