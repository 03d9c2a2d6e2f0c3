"""Channel traffic reports over flagged clicks.

For grain g in hour, day and month, with ``first_g`` that grain's flag:

    pv = sum(hits)               new_count = sum(is_new)
    uv = sum(first_g)            old_count = count(is_new = 0 and first_g = 1)

so uv = new_count + old_count on every row.  A visitor counts in uv only under
the dimension value of the click that was flagged (first touch), so a row can
have pv > 0 and uv = 0; distinct counting per dimension is a different figure
(see :func:`approx_dimension_visitors`).

Every report is one aggregation over the clicks expanded to one row per grain
(and per dimension for the combined pass).  The aggregates are sums, so Spark
combines them in every task before the shuffle and a hot channel never
concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.columns import CLICK_GRAINS, MS_PER_HOUR, is_blank, utc_labels
from shopstream.operators.clicks import area

GRAIN_FLAG = {"hour": "is_hour_new", "day": "is_day_new", "month": "is_month_new"}
MEASURES = ["pv", "uv", "new_count", "old_count"]

# report name -> (dimension column, measures it keeps)
REPORTS = {
    "channel_realhot": (None, ["visited"]),
    "channel_pvuv": (None, ["pv", "uv"]),
    "channel_freshness": (None, ["new_count", "old_count"]),
    "channel_area": ("area", MEASURES),
    "channel_network": ("network", MEASURES),
    "channel_browser": ("browser", MEASURES),
}
REPORT_MEASURES = {name: measures for name, (_, measures) in REPORTS.items()}
ALL_MEASURES = ["visited", "pv", "uv", "new_count", "old_count"]
LONG_COLUMNS = ["report", "channel_id", "period", "dimension", "grain"] + ALL_MEASURES


def grain_rows(labels: dict[str, Column]) -> Column:
    """One struct per calendar grain: (grain, period, first) for ``inline``."""
    return F.array(*[
        F.struct(F.lit(g).alias("grain"), labels[g].alias("period"),
                 F.col(GRAIN_FLAG[g]).alias("first"))
        for g in CLICK_GRAINS])


def expand_grains(flagged: DataFrame, keep: list[str]) -> DataFrame:
    """One row per click and grain with ``grain``, ``period`` and ``first``."""
    labels = utc_labels(F.unix_millis("event_time"))
    return flagged.select(*keep, "hits", "is_new", F.inline(grain_rows(labels)))


def _measures() -> list[Column]:
    first = F.col("first")
    return [
        F.sum("hits").cast("bigint").alias("pv"),
        F.sum(first).cast("bigint").alias("uv"),
        F.sum("is_new").cast("bigint").alias("new_count"),
        F.count_if((F.col("is_new") == 0) & (first == 1)).cast("bigint").alias("old_count"),
    ]


def traffic_report(flagged: DataFrame, dimension: str | None = None) -> DataFrame:
    """pv, uv, new_count and old_count per (channel_id[, dimension], grain, period).

    ``flagged`` is the output of :func:`visitor_flags` carrying the dimension
    column (``area``, ``network`` or ``browser``) when one is asked for.
    """
    keys = ["channel_id"] + ([dimension] if dimension else [])
    rows = expand_grains(flagged, keys)
    return rows.groupBy(*keys, "grain", "period").agg(*_measures())


def channel_hits(clicks: DataFrame) -> DataFrame:
    """All-time sum of hits per channel (NULL channel is its own row)."""
    return clicks.groupBy("channel_id").agg(F.sum("hits").cast("bigint").alias("visited"))


def channel_pv_uv(flagged: DataFrame) -> DataFrame:
    return traffic_report(flagged).select("channel_id", "grain", "period", "pv", "uv")


def channel_freshness(flagged: DataFrame, hourly_old_only: bool = False) -> DataFrame:
    """New versus returning visitors per channel and period.

    ``hourly_old_only`` gives the legacy form of the report, which counts
    returning visitors only at hour grain (0 on day and month rows).
    """
    report = traffic_report(flagged)
    old = F.col("old_count")
    if hourly_old_only:
        old = F.when(F.col("grain") == "hour", old).otherwise(F.lit(0).cast("bigint"))
    return report.select("channel_id", "grain", "period", "new_count", old.alias("old_count"))


def with_area(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("area", area())


def dimension_report(flagged: DataFrame, dimension: str) -> DataFrame:
    """Channel report split by ``area``, ``network`` or ``browser``."""
    if dimension == "area" and "area" not in flagged.columns:
        flagged = with_area(flagged)
    return traffic_report(flagged, dimension).select(
        "channel_id", dimension, "grain", "period", *MEASURES)


def all_reports(flagged: DataFrame, reports: list[str] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """All six reports, or the named ones, in long form from one pass over the clicks.

    ``by`` names further columns of the clicks that split every report row.
    Flags are summed, so a correction can be a row with hits 0 and flag -1.

    Clicks are first summed by channel and hour, alone and with one dimension
    at a time.  Only these few rows get period labels and are summed again per
    grain, and the reports are then chosen from the sums.
    """
    chosen = list(REPORTS) if reports is None else reports
    if unknown := set(chosen) - set(REPORTS):
        raise ValueError(f"unknown reports: {sorted(unknown)}")
    if "area" not in flagged.columns:
        flagged = with_area(flagged)
    dims = list(dict.fromkeys(REPORTS[r][0] for r in chosen if REPORTS[r][0]))
    first_counts = [count for g, flag in GRAIN_FLAG.items() for count in (
        F.sum(flag).cast("bigint").alias(f"uv_{g}"),
        F.sum(F.col(flag) - F.col("is_new")).cast("bigint").alias(f"old_{g}"))]
    alone = ["channel_id", "_hour", *by]
    kind = F.coalesce(F.lit(None).cast("string"), *[F.when(F.grouping(d) == 0, d) for d in dims])
    hourly = (flagged.withColumn("_hour", F.floor(F.unix_millis("event_time") / F.lit(MS_PER_HOUR)))
              .groupingSets([alone, *[[*alone, d] for d in dims]], *alone, *dims)
              .agg(kind.alias("_kind"), F.sum("hits").cast("bigint").alias("pv"),
                   F.sum("is_new").cast("bigint").alias("new_count"), *first_counts))
    labels = utc_labels(F.col("_hour") * F.lit(MS_PER_HOUR))
    none = F.lit(None)
    # in a set without a dimension its column is null, so at most one is filled
    labelled = hourly.select(
        "channel_id", *by, "_kind", "pv", "new_count", *[f"{c}_{g}" for c in ("uv", "old") for g in CLICK_GRAINS],
        F.coalesce(none.cast("string"), *[F.col(d).cast("string") for d in dims]).alias("dimension"),
        *[labels[g].alias(f"_{g}") for g in CLICK_GRAINS])

    def counts(grain: str | None) -> Column:
        return F.struct(
            F.lit(grain).cast("string").alias("grain"), (F.col(f"_{grain}") if grain else none).cast("string").alias("period"),
            *[(F.col(f"{c}_{grain}") if grain else none).cast("bigint").alias(f"{c}_count" if c == "old" else c)
              for c in ("uv", "old")])

    def names(dimension: str | None, all_time: bool = False) -> Column:
        return F.array(*[F.lit(r) for r in chosen if REPORTS[r][0] == dimension
                         and (r == "channel_realhot") == all_time]).cast("array<string>")

    keys = ["channel_id", "period", "dimension", "grain", *by]
    sums = (labelled.select("channel_id", *by, "_kind", "dimension", "pv", "new_count",
                            F.inline(F.array(*[counts(g) for g in (None, *CLICK_GRAINS)])))
            .filter(F.col("_kind").isNull() | F.col("grain").isNotNull())
            .groupBy("_kind", *keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES]))
    named = F.when(F.col("grain").isNull(), names(None, all_time=True))
    for d in dims:
        named = named.when(F.col("_kind") == d, names(d))
    rows = sums.withColumn("visited", F.col("pv")).select(
        F.explode(named.when(F.col("_kind").isNull(), names(None))).alias("report"), *keys, *ALL_MEASURES)
    return rows.select("report", *keys, *[
        F.when(F.col("report").isin([r for r in chosen if m in REPORT_MEASURES[r]]), F.col(m)).alias(m)
        for m in ALL_MEASURES])


def approx_channel_visitors(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per (channel_id, grain, period).

    HyperLogLog++ sketches merge in every task before the shuffle, so the cost
    does not grow with the number of clicks per group.  Blank users are left
    out; user ids are compared as decoded text.
    """
    kept = clicks.filter(~is_blank("user_id"))
    labels = utc_labels(F.unix_millis("event_time"))
    rows = kept.select("channel_id", "user_id", F.inline(F.array(*[
        F.struct(F.lit(g).alias("grain"), labels[g].alias("period")) for g in CLICK_GRAINS])))
    return (rows.groupBy("channel_id", "grain", "period")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("visitors")))


def approx_dimension_visitors(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per (kind, channel_id, dimension, day).

    Unlike the first-touch reports, a visitor counts under every browser,
    carrier and area they used that day.
    """
    kept = clicks.filter(~is_blank("user_id")).withColumn("area", area())
    day = utc_labels(F.unix_millis("event_time"))["day"]
    rows = kept.select("channel_id", "user_id", day.alias("day"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("dimension_kind"), F.col(k).alias("dimension"))
        for k in ("browser", "network", "area")])))
    return (rows.groupBy("dimension_kind", "channel_id", "dimension", "day")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("visitors")))
