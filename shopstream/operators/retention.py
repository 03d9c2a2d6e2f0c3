"""How many visitors first seen in one day or month come back in later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import MS_PER_DAY, is_blank, utc_labels


def visitor_retention(clicks: DataFrame) -> DataFrame:
    """Return (channel_id, grain, cohort, period, visitors, cohort_size) for grains day and month.

    A visitor is (user_id, channel_id); blank users are left out, and a NULL
    channel is one of its own.  The cohort is the period of the visitor's
    earliest click in event time.  Clicks shrink to one row per visitor and day
    in every task before they move, so a visitor's group holds at most as many
    rows as there are days.
    """
    day = F.floor(F.unix_millis("event_time") / MS_PER_DAY)
    days = clicks.filter(~is_blank("user_id")).select("user_id", "channel_id", day.alias("_day")).distinct()
    visits = Window.partitionBy("user_id", "channel_id").orderBy("_day")
    labels, first = utc_labels(F.col("_day") * MS_PER_DAY), utc_labels(F.col("_first") * MS_PER_DAY)
    placed = days.select("*", F.first("_day").over(visits).alias("_first"), F.lag("_day").over(visits).alias("_before"))
    month_before = utc_labels(F.col("_before") * MS_PER_DAY)["month"]
    grains = F.array(*[F.struct(F.lit(g).alias("grain"), first[g].alias("cohort"), labels[g].alias("period"), counts.alias("counts"))
                       for g, counts in (("day", F.lit(True)), ("month", ~labels["month"].eqNullSafe(month_before)))])
    sizes = (placed.select("channel_id", F.inline(grains)).filter("counts")
             .groupBy("channel_id", "grain", "cohort", "period").agg(F.count("*").alias("visitors")))
    cohort = Window.partitionBy("channel_id", "grain", "cohort")
    return sizes.withColumn("cohort_size", F.max(F.when(F.col("period") == F.col("cohort"), F.col("visitors"))).over(cohort))
