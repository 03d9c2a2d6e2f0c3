"""Visitor first-visit flags, stored last visits and their refresh.

A visitor is (user_id, channel_id).  Each click is compared with the
visitor's previous click (by arrival ``seq``, or by event time): it is new in
a grain when its UTC hour, day or month is later than the previous click's.
The very first click of a visitor with no stored history is new ever and new
in every grain.  Blank users (null, empty or white space) have no history and
are new on every click.

Scale.  The comparison is a ``lag`` over each visitor's clicks, but a window
partitioned by visitor alone puts a hot visitor (one user can make a large
share of all clicks) into a single task.  So the lag runs per (visitor,
bucket): visitors with more than ``hot_threshold`` clicks are split into
buckets, consecutive ranges of ``seq`` or event time with about equally many
of their clicks (:mod:`shopstream.functions.ranges`); every other visitor
has one bucket.  The first click of a bucket takes its previous time from the
last click of the visitor's previous bucket (or from stored history) through a
small per-bucket table.  The result is exact for any threshold and range size; the
set of hot visitors is bounded by (clicks / threshold) and is broadcast only
after its size is checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import MS_PER_DAY, MS_PER_HOUR, exact_millis, is_blank
from shopstream.functions.ranges import RANGE_ROWS, range_cuts, with_range
from shopstream.operators.totals import delete_rows, lookup, upsert_rows

FLAG_COLUMNS = ["is_new", "is_hour_new", "is_day_new", "is_month_new"]

# A visitor with more clicks than this is split into buckets.  At most
# clicks / threshold visitors are hot, and that set is broadcast only up to a
# million keys.
DEFAULT_HOT_THRESHOLD = 1_000_000
MAX_BROADCAST_HOT_KEYS = 1_000_000


def month_index(ms: Column) -> Column:
    """Months since year 0, in UTC."""
    day = F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))
    return F.year(day) * 12 + F.month(day)


def flags_from_previous(ms: Column, prev_ms: Column, new_ever: Column | None = None) -> list[Column]:
    """The four 0/1 flags of a click at ``ms`` whose previous visit is ``prev_ms``.

    ``prev_ms`` is NULL for a first visit.  Comparing hour, day and month
    indexes is the same as comparing the fixed-width UTC labels.
    """
    first = prev_ms.isNull()
    if new_ever is None:
        new_ever = first

    def later(unit: Column) -> Column:
        return F.when(first | unit, 1).otherwise(0)

    hour = later(F.floor(ms / F.lit(MS_PER_HOUR)) > F.floor(prev_ms / F.lit(MS_PER_HOUR)))
    day = later(F.floor(ms / F.lit(MS_PER_DAY)) > F.floor(prev_ms / F.lit(MS_PER_DAY)))
    month = later(month_index(ms) > month_index(prev_ms))
    return [F.when(new_ever, 1).otherwise(0).alias("is_new"),
            hour.alias("is_hour_new"), day.alias("is_day_new"), month.alias("is_month_new")]


def all_new_flags() -> list[Column]:
    return [F.lit(1).alias(c) for c in FLAG_COLUMNS]


def history_millis(history: DataFrame, *keep: str) -> DataFrame:
    """Stored visits usable as a starting point: (row_key, hist_ms) and the columns to keep.

    A stored visit counts only with a non-blank stored user and a time that is
    a whole number of epoch milliseconds.
    """
    return (history.filter(~is_blank("user_id"))
            .select("row_key", exact_millis("last_visited_time").alias("hist_ms"), *keep)
            .filter(F.col("hist_ms").isNotNull()))


def visitor_key(user: str = "user_id", channel: str = "channel_id") -> Column:
    """Stored-history key ``user:channel`` (NULL when either part is NULL)."""
    return F.concat(F.col(user), F.lit(":"), F.col(channel))


def _hot_visitors(keyed: DataFrame, hot_threshold: int) -> DataFrame | None:
    """Visitors with more than ``hot_threshold`` clicks, or None if there are none.

    At most clicks / hot_threshold visitors qualify.  The set is counted before
    it is broadcast; a larger set is joined without a broadcast.
    """
    hot = (keyed.groupBy("user_id", "_c", "_cn").count()
           .filter(F.col("count") > hot_threshold)
           .select("user_id", "_c", "_cn", F.lit(True).alias("_hot")))
    n_hot = hot.count()
    if n_hot == 0:
        return None
    return F.broadcast(hot) if n_hot <= MAX_BROADCAST_HOT_KEYS else hot


def visitor_flags(clicks: DataFrame, order: str = "arrival", history: DataFrame | None = None,
                  no_channel_visits: DataFrame | None = None,
                  hot_threshold: int = DEFAULT_HOT_THRESHOLD,
                  range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``is_new``, ``is_hour_new``, ``is_day_new``, ``is_month_new`` to clicks.

    ``clicks`` needs ``seq``, ``user_id``, ``channel_id`` and ``event_time``;
    all its columns are carried.  ``order`` is ``"arrival"`` (by ``seq``: a
    late click is never new and rewinds the comparison, as the live job
    behaves) or ``"event_time"`` (by (event_time, seq): exact first visits).
    ``history`` is a user_history table: a visitor with a stored visit starts
    from it, so its first click is not new ever.  Its keys need a channel;
    ``no_channel_visits`` (user_id, last_visited_ms) holds the earlier visits of
    clicks without one, as :func:`visits_without_channel` gives them.
    """
    if order not in ("arrival", "event_time"):
        raise ValueError(f"order must be 'arrival' or 'event_time', not {order!r}")
    cols = clicks.columns
    blank = is_blank("user_id")
    blanks = clicks.filter(blank).select(*cols, *all_new_flags())

    # A NULL channel is a visitor of its own: key on (text, is-null) so that
    # every join below is a plain equi-join on the window's partitioning.
    keyed = (clicks.filter(~blank)
             .withColumn("_ms", F.unix_millis("event_time"))
             .withColumn("_c", F.coalesce(F.col("channel_id"), F.lit("")))
             .withColumn("_cn", F.col("channel_id").isNull()))
    order_cols = ["seq"] if order == "arrival" else ["_ms", "seq"]

    hot = _hot_visitors(keyed, hot_threshold)
    if hot is None:
        keyed = keyed.withColumn("_hot", F.lit(False)).withColumn("_bucket", F.lit(0).cast("bigint"))
    else:
        keyed = (keyed.join(hot, ["user_id", "_c", "_cn"], "left")
                 .withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False))))
        place = F.col(order_cols[0])
        keyed = (with_range(keyed, place, range_cuts(keyed.filter("_hot"), place, range_rows))
                 .withColumn("_bucket", F.when(F.col("_hot"), F.col("_range")).otherwise(0).cast("bigint")))

    part = ["user_id", "_c", "_cn", "_bucket"]
    in_bucket = Window.partitionBy(*part).orderBy(*order_cols)
    lagged = keyed.withColumn("_prev_in", F.lag("_ms").over(in_bucket))
    carry = _carry_table(keyed, order, hot is not None, history, no_channel_visits)
    if carry is None:
        prev = F.col("_prev_in")
        flagged = lagged.select(*cols, *flags_from_previous(F.col("_ms"), prev))
    else:
        cond = [F.col(c) == F.col(f"_k{c}") for c in part]
        joined = lagged.join(carry, cond[0] & cond[1] & cond[2] & cond[3], "left")
        prev = F.coalesce(F.col("_prev_in"), F.col("_carry"))
        flagged = joined.select(*cols, *flags_from_previous(F.col("_ms"), prev))
    return flagged.unionByName(blanks)


def _carry_table(keyed: DataFrame, order: str, any_hot: bool,
                 history: DataFrame | None, no_channel_visits: DataFrame | None) -> DataFrame | None:
    """Previous visit time for the first click of each (visitor, bucket).

    Hot visitors: the last click of the previous bucket, from a per-bucket
    aggregate of their clicks only (combined in every task, so one row per
    bucket crosses the network).  First buckets: the stored visit, from the
    distinct visitors joined to history.  None when neither applies, so the
    common case costs a single shuffle.
    """
    part = ["user_id", "_c", "_cn", "_bucket"]
    parts = []
    if any_hot:
        last_ms = (F.max_by("_ms", F.col("seq")) if order == "arrival" else F.max("_ms"))
        buckets = (keyed.filter("_hot").groupBy(*part).agg(last_ms.alias("_last_ms"))
                   .withColumn("_carry", F.lag("_last_ms").over(
                       Window.partitionBy("user_id", "_c", "_cn").orderBy("_bucket")))
                   .select(*part, "_carry"))
        parts.append(buckets)
    if history is not None or no_channel_visits is not None:
        first = Window.partitionBy("user_id", "_c", "_cn")
        visitors = (keyed.groupBy(*part).agg(F.first("channel_id").alias("channel_id"))
                    .withColumn("_first", F.col("_bucket") == F.min("_bucket").over(first))
                    .filter("_first")
                    .withColumn("row_key", visitor_key()))
        if history is not None:
            parts.append(visitors.join(history_millis(history), "row_key")
                         .select(*part, F.col("hist_ms").alias("_carry")))
        if no_channel_visits is not None:
            parts.append(visitors.filter("_cn").join(no_channel_visits, "user_id")
                         .select(*part, F.col("last_visited_ms").alias("_carry")))
    if not parts:
        return None
    carry = reduce(DataFrame.unionByName, parts)
    # a bucket can appear in several parts only as a visitor's first bucket, where
    # the previous-bucket carry is NULL; keep the non-NULL one
    carry = carry.groupBy(*part).agg(F.max("_carry").alias("_carry"))
    return carry.select(*[F.col(c).alias(f"_k{c}") for c in part], "_carry")


def history_lookup(clicks: DataFrame, history: DataFrame) -> DataFrame:
    """Each click with its visitor's stored ``last_visited_time``.

    The empty string stands for no stored row, a NULL cell, or a NULL user or
    channel.  Stored text is returned unchanged.
    """
    keyed = clicks.select("seq", "user_id", "channel_id", visitor_key().alias("row_key"))
    return lookup(keyed, history, ["row_key"], "last_visited_time").select(
        "seq", "user_id", "channel_id", "last_visited_time")


def visitor_history(clicks: DataFrame) -> DataFrame:
    """Last visit per (user_id, channel_id): event time of the last click to arrive.

    Blank users and NULL channels are left out.  ``max_by`` aggregates
    partially in every task, so a hot visitor never gathers in one task.
    """
    kept = clicks.filter(~is_blank("user_id") & F.col("channel_id").isNotNull())
    last = (kept.groupBy("user_id", "channel_id")
            .agg(F.max_by(F.unix_millis("event_time"), F.col("seq")).alias("last_visited_ms")))
    return last.select(visitor_key().alias("row_key"), "user_id", "channel_id",
                       "last_visited_ms")


def visits_without_channel(clicks: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Last visit per user over clicks that name no channel: (user_id, last_visited_ms).

    The stored history has no key for them, so incremental loads hand them on
    separately.  ``earlier`` is the table of the load before.
    """
    new = (clicks.filter(~is_blank("user_id") & F.col("channel_id").isNull())
           .groupBy("user_id").agg(F.max_by(F.unix_millis("event_time"), F.col("seq")).alias("last_visited_ms")))
    return new if earlier is None else new.unionByName(earlier.join(new, "user_id", "left_anti"))


def refresh_history(history: DataFrame, last_visits: DataFrame) -> DataFrame:
    """Upsert stored history with new last visits.

    Keys present in ``last_visits`` take its user, channel and time (as decimal
    text), even when the stored time is later; other stored rows keep every
    cell unchanged; new keys are added.
    """
    new = last_visits.select("row_key", "user_id", "channel_id",
                             F.col("last_visited_ms").cast("string").alias("last_visited_time"))
    return upsert_rows(history, new, ["row_key"], null_keys=False)


def erase_visitors(history: DataFrame, mirror: DataFrame, users: DataFrame,
                   orders_table: str = "mysql.mall.orders") -> DataFrame:
    """Stored history and mirrored rows without the listed users, as (table_name, row_key, cells).

    ``users`` has one column ``user_id``; NULL and blank ids name nobody.  A
    history row belongs to the user before the last colon of its key, an order
    to its ``userId`` cell; rows of other mirrored tables always stay.
    """
    listed = users.filter(~is_blank("user_id")).select(F.col("user_id").alias("_user")).distinct()
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value"))
                      for c in ("user_id", "channel_id", "last_visited_time")])
    visits = history.select(
        F.lit("user_history").alias("table_name"), "row_key",
        F.map_from_entries(F.filter(pairs, lambda p: p["value"].isNotNull())).alias("cells"),
        F.regexp_extract("row_key", r"(?s)^(.*):[^:]*$", 1).alias("_user"))
    rows = mirror.select("table_name", "row_key", "cells",
                         F.when(F.col("table_name") == F.lit(orders_table), F.col("cells")["userId"]).alias("_user"))
    # rows of nobody are not joined: their missing user would gather them in one task
    owned = visits.unionByName(rows.filter(F.col("_user").isNotNull()))
    return (delete_rows(owned, listed, ["_user"]).drop("_user")
            .unionByName(rows.filter(F.col("_user").isNull()).drop("_user")))
