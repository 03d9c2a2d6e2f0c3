"""Batch jobs that write their tables.

Every job reads its raw inputs once, writes intermediate results to the
shared checkpoint folder where a result feeds several outputs (this also cuts
lineage, so a lost executor recomputes from the written table, not from the
raw topic), and writes final tables to a new location.  Nothing is collected
to the Spark driver except the size check of the hot-visitor set.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators import changes, clicks, month_totals, orders, totals, traffic, visitors
from shopstream.plans import clicks as click_plans
from shopstream.plans import mirror as mirror_plans
from shopstream.session import scratch_path, stage_table, table_path
from shopstream.sources.bucketed import read_bucketed, write_bucketed
from shopstream.sources.connectors import publish_messages
from shopstream.sources.topics import read_click_topic, read_table


def _stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write parsed rows under the checkpoint folder and read them back.

    The raw message text is kept only on rejected rows, which are the only
    ones that need it, so the staged table is not larger than the input.
    """
    keep_raw = F.when(F.col("reason").isNotNull(), F.col("value"))
    return stage_table(df.withColumn("value", keep_raw), name)


def run_click_backfill(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Raw clicks to the six report tables, rejects and refreshed history.

    The click topic is parsed once; decoded clicks and rejects are split from
    that one pass.  Reports continue from the stored visitor history.
    Returns the written locations.
    """
    parsed = _stage(spark, clicks.parse_click_messages(
        read_click_topic(spark, table_path(tables_dir, "click_log"))), "parsed-clicks")
    rejects = (parsed.filter(F.col("reason").isNotNull())
               .select("seq", "topic_partition", "topic_offset", "value", "reason"))
    decoded = parsed.filter(F.col("reason").isNull()).select(*clicks.CLICK_COLUMNS)
    history = click_plans.user_history(spark, tables_dir)

    flagged = visitors.visitor_flags(decoded, history=history)
    written = {name: os.path.join(out_dir, name)
               for name in ("reports", "click_rejects", "user_history")}
    (traffic.all_reports(flagged).write.mode("overwrite").partitionBy("report")
     .parquet(written["reports"]))
    rejects.write.mode("overwrite").parquet(written["click_rejects"])
    visitors.refresh_history(history, visitors.visitor_history(decoded)).write.mode(
        "overwrite").parquet(written["user_history"])
    return written


def run_metric_totals(spark: SparkSession, tables_dir: str, reports_dir: str, totals_dir: str, load: int = 0) -> list[str]:
    """Add a backfill's reports to the running totals kept by month under ``totals_dir``.

    Load 0 starts from the stored ``metric_totals`` table; later loads count up
    and read and write only the months that their reports touch.  A load that is
    repeated replaces itself.  Returns the months written;
    :func:`shopstream.operators.month_totals.month_totals` reads the totals.
    """
    stored_path = table_path(tables_dir, "metric_totals")
    _new_locations(totals_dir, ("",), [stored_path, reports_dir])
    if load == 0:
        month_totals.start_totals(totals_dir, totals.stored_totals(totals.read_totals(spark, stored_path)))
    return month_totals.add_to_totals(spark, totals_dir, spark.read.parquet(reports_dir), load)


LOAD_OUTPUTS = ("metric_totals", "user_history", "no_channel_visits", "click_rejects")


def _new_locations(out_dir: str, names: tuple[str, ...], inputs: list[str]) -> dict[str, str]:
    """Where a job writes; raises when it would write over, into or around an input."""
    written = {name: os.path.join(out_dir, name) for name in names}
    for target in map(os.path.abspath, written.values()):
        for source in map(os.path.abspath, inputs):
            if f"{target}/".startswith(f"{source}/") or f"{source}/".startswith(f"{target}/"):
                raise ValueError(f"{target} overlaps the input {source}; write to a new location")
    return written


def load_clicks(spark: SparkSession, topic: DataFrame, stored: dict[str, str], out_dir: str,
                stored_buckets: int = 0, buckets: int = 0) -> dict[str, str]:
    """One incremental load: new clicks of the topic onto stored history and totals.

    ``stored`` locates ``user_history``, ``metric_totals`` and, after a first
    load, ``no_channel_visits``.  Their new versions and the click rejects are
    written under ``out_dir``, and the returned locations are the next load's
    ``stored``.  Loads taken in ``seq`` order add up to one load of all clicks.

    With ``buckets`` the history is written in so many buckets of its row key.
    The next load is told so by ``stored_buckets`` and joins the stored history
    without moving it.
    """
    written = _new_locations(out_dir, LOAD_OUTPUTS, list(stored.values()))
    parsed = _stage(spark, clicks.parse_click_messages(topic), "parsed-clicks")
    decoded = parsed.filter(F.col("reason").isNull()).select(*clicks.CLICK_COLUMNS)
    if stored_buckets:
        history = read_bucketed(spark, stored["user_history"], schemas.USER_HISTORY, "row_key", stored_buckets)
    else:
        history = read_table(spark, stored["user_history"], schemas.USER_HISTORY)
    no_channel = None
    if "no_channel_visits" in stored:
        no_channel = read_table(spark, stored["no_channel_visits"], "user_id string, last_visited_ms bigint")
    flagged = visitors.visitor_flags(decoded, history=history, no_channel_visits=no_channel)
    new_totals = totals.accumulate_totals(totals.read_totals(spark, stored["metric_totals"]),
                                          traffic.all_reports(flagged))
    results = {
        "metric_totals": totals.totals_as_stored(new_totals),
        "user_history": visitors.refresh_history(history, visitors.visitor_history(decoded)),
        "no_channel_visits": visitors.visits_without_channel(decoded, no_channel),
        "click_rejects": parsed.filter(F.col("reason").isNotNull())
                               .select("seq", "topic_partition", "topic_offset", "value", "reason")}
    if buckets:
        write_bucketed(results.pop("user_history"), written["user_history"], "row_key", buckets)
    for name, result in results.items():
        result.write.mode("overwrite").parquet(written[name])
    return written


def run_click_increment(spark: SparkSession, clicks_path: str, history_path: str, totals_path: str,
                        out_dir: str, no_channel_path: str | None = None,
                        stored_buckets: int = 0, buckets: int = 0) -> dict[str, str]:
    """Load a folder of newly landed clicks onto stored tables (:func:`load_clicks`)."""
    stored = {"user_history": history_path, "metric_totals": totals_path}
    if no_channel_path:
        stored["no_channel_visits"] = no_channel_path
    _new_locations(out_dir, LOAD_OUTPUTS, [clicks_path, *stored.values()])
    return load_clicks(spark, read_click_topic(spark, clicks_path), stored, out_dir, stored_buckets, buckets)


def click_metrics_incremental(spark: SparkSession, tables_dir: str, cut: int | None = None, buckets: int = 16) -> DataFrame:
    """Report totals after loading the click log in two parts, up to ``cut`` and after it.

    The second load starts only from what the first one wrote, as a daily load
    does.  Without a cut the middle of the log's ``seq`` range is taken.
    """
    topic = read_click_topic(spark, table_path(tables_dir, "click_log"))
    if cut is None:
        cut = topic.agg(F.floor((F.min("seq") + F.max("seq")) / 2)).first()[0] or 0
    stored = {name: table_path(tables_dir, name) for name in ("user_history", "metric_totals")}
    first = load_clicks(spark, topic.filter(F.col("seq") <= cut), stored, scratch_path(spark, "first-load"),
                        buckets=buckets)
    del first["click_rejects"]
    second = load_clicks(spark, topic.filter(F.col("seq") > cut), first, scratch_path(spark, "second-load"),
                         stored_buckets=buckets, buckets=buckets)
    return totals.stored_totals(totals.read_totals(spark, second["metric_totals"]))


def run_payment_report(spark: SparkSession, mirror: DataFrame, out_dir: str,
                       table: str = orders.DEFAULT_ORDERS_TABLE) -> dict[str, str]:
    """Order rejects and the payment analysis table (overwritten) from a mirror."""
    parsed = orders.parse_orders(mirror, table)
    written = {"order_rejects": os.path.join(out_dir, "order_rejects"),
               "analysis_payment": os.path.join(out_dir, "analysis_payment")}
    parsed.filter(F.col("reason").isNotNull()).select("row_key", "reason").write.mode(
        "overwrite").parquet(written["order_rejects"])
    valid = parsed.filter(F.col("reason").isNull()).select(*orders.ORDER_COLUMNS)
    orders.payment_summary(valid).write.mode("overwrite").parquet(written["analysis_payment"])
    return written


def run_mirror_merge(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Apply the change log to the stored mirror; write it per table, plus rejects."""
    parsed = _stage(spark, changes.parse_change_messages(
        mirror_plans.change_topic_read(spark, tables_dir)), "parsed-changes")
    written = {"mirror": os.path.join(out_dir, "mirror"),
               "change_rejects": os.path.join(out_dir, "change_rejects")}
    parsed.filter(F.col("reason").isNotNull()).select("seq", "value", "reason").write.mode(
        "overwrite").parquet(written["change_rejects"])
    valid = parsed.filter(F.col("reason").isNull()).select(*changes.DECODED_COLUMNS)
    merged = changes.apply_mutations(changes.changes_to_mutations(valid),
                                     base=mirror_plans.mirror_rows(spark, tables_dir))
    merged.write.mode("overwrite").partitionBy("table_name").parquet(written["mirror"])
    return written


def run_change_to_payment(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Mirror merge, then the payment report read from the written mirror."""
    written = run_mirror_merge(spark, tables_dir, out_dir)
    mirror = spark.read.schema(schemas.MIRROR_ROWS).parquet(written["mirror"])
    written.update(run_payment_report(spark, mirror, out_dir))
    return written


def publish_collector_requests(spark: SparkSession, tables_dir: str, topic_dir: str) -> None:
    """Wrap collector request bodies and publish them, unkeyed, to a click topic folder."""
    requests = read_table(spark, table_path(tables_dir, "collector_requests"),
                          schemas.COLLECTOR_REQUESTS)
    publish_messages(clicks.wrap_requests(requests), topic_dir)


def publish_binlog(spark: SparkSession, tables_dir: str, topic_dir: str) -> None:
    """Encode captured log entries and publish them keyed by table and row key."""
    messages = changes.encode_binlog(mirror_plans.binlog_entries(spark, tables_dir))
    publish_messages(messages.withColumnRenamed("msg_key", "key"), topic_dir, key="key")
