"""Mirroring and payment jobs over a folder of landed tables.

Inputs are ``change_log.parquet`` (the landed row-change topic),
``mirror_rows.parquet`` (stored mirrored rows) and ``binlog_entries.parquet``
(captured log entries not yet published).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions.columns import is_one_json_object, parse_in_list, quote_numbers
from shopstream.operators import changes, orders, row_history, visitors
from shopstream.session import stage_table, table_path
from shopstream.sources.topics import read_change_topic, read_table


def change_topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed change topic in its fixed shape, every landed row once."""
    return read_change_topic(spark, table_path(tables_dir, "change_log"))


def mirror_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "mirror_rows"), schemas.MIRROR_ROWS)


def binlog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "binlog_entries"), schemas.BINLOG_ENTRIES)


def change_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.decode_changes(change_topic_read(spark, tables_dir))


def change_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.change_rejects(change_topic_read(spark, tables_dir))


def change_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.changes_to_mutations(change_decode(spark, tables_dir))


def mirror_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirrored tables built from the change log alone."""
    return changes.apply_mutations(change_mutations(spark, tables_dir))


def mirror_merge_base(spark: SparkSession, tables_dir: str,
                      only_table: str | None = None) -> DataFrame:
    """Stored mirrored rows with the change log applied.

    ``only_table`` restricts the merge to one mirrored table.  A row never
    changes table, so filtering both sides first gives the same rows for that
    table while the scan and the join skip every other table (a filter after a
    full outer join cannot be pushed below it).
    """
    mutations = change_mutations(spark, tables_dir)
    base = mirror_rows(spark, tables_dir)
    if only_table is not None:
        mutations = mutations.filter(F.col("table_name") == F.lit(only_table))
        base = base.filter(F.col("table_name") == F.lit(only_table))
    return changes.apply_mutations(mutations, base=base)


def mirror_row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every mirrored row: what it held, from which change until which."""
    return row_history.row_history(change_decode(spark, tables_dir), mirror_rows(spark, tables_dir))


def binlog_to_change_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.encode_binlog(binlog_entries(spark, tables_dir))


def binlog_mirror_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode captured entries, decode them as the mirror job does, and apply."""
    messages = changes.encode_binlog(binlog_entries(spark, tables_dir))
    topic = messages.select(F.col("row_index").cast("bigint").alias("seq"), "value")
    return changes.apply_mutations(changes.changes_to_mutations(changes.decode_changes(topic)))


def mirror_table_scan(spark: SparkSession, tables_dir: str,
                      table: str = orders.DEFAULT_ORDERS_TABLE) -> DataFrame:
    return changes.mirror_table_json(mirror_rows(spark, tables_dir), table)


def order_decode(spark: SparkSession, tables_dir: str,
                 table: str = orders.DEFAULT_ORDERS_TABLE) -> DataFrame:
    return orders.decode_orders(mirror_rows(spark, tables_dir), table)


def order_rejects(spark: SparkSession, tables_dir: str,
                  table: str = orders.DEFAULT_ORDERS_TABLE) -> DataFrame:
    return orders.order_rejects(mirror_rows(spark, tables_dir), table)


def payment_report(spark: SparkSession, tables_dir: str,
                   table: str = orders.DEFAULT_ORDERS_TABLE) -> DataFrame:
    """Payment amount and count per method by pay day, month and year."""
    return orders.payment_summary(orders.decode_orders(mirror_rows(spark, tables_dir), table))


def change_to_payment_report(spark: SparkSession, tables_dir: str,
                             table: str = orders.DEFAULT_ORDERS_TABLE) -> DataFrame:
    """Apply the change log to the stored mirror, then report payments."""
    mirror = mirror_merge_base(spark, tables_dir, only_table=table)
    return orders.payment_summary(orders.decode_orders(mirror, table))


def category_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order amount and count per product category by pay day, month and year."""
    mirror = mirror_rows(spark, tables_dir)
    sold = orders.with_category(orders.decode_orders(mirror), mirror)
    return orders.payment_summary(sold, by=("category_id", "category_name"))


def mirror_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored mirror cells that are stale, missing or left over, judged by the change log."""
    return changes.mirror_differences(mirror_rows(spark, tables_dir), mirror_merge_base(spark, tables_dir))


def visitor_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit history and mirrored rows without the users named in collector requests.

    The erased tables are written under the checkpoint folder and read back,
    so no stored table is overwritten while it is read.
    """
    requests = read_table(spark, table_path(tables_dir, "collector_requests"), schemas.COLLECTOR_REQUESTS)
    bodies = requests.select("body", parse_in_list(quote_numbers(F.col("body"))).alias("parsed"))
    users = bodies.filter(is_one_json_object("body", F.col("parsed"))).select(
        F.try_variant_get("parsed", "$[0].userID", "string").alias("user_id"))
    history = read_table(spark, table_path(tables_dir, "user_history"), schemas.USER_HISTORY)
    return stage_table(visitors.erase_visitors(history, mirror_rows(spark, tables_dir), users), "visitor-erasure")
