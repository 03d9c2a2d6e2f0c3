"""Connected components of a link table, as iterative Spark joins.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): links are rewired towards the smallest
neighbour until every node points at the smallest node it can reach.  Each
round is written to the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import stage_table


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """From (a, b) links return (node, root) for every linked node but the roots.

    ``root`` is the smallest node reachable.  Links to itself and null ends
    are ignored; repeated links do no harm.
    """
    stars = stage_table(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "component-links")
    before = _signature(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("lowest"))
        large = (both.join(lowest, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct())
        large = stage_table(large, "component-large")
        lowest = large.groupBy("node").agg(F.min("root").alias("lowest"))
        small = (large.join(lowest, "node").where("root != lowest")
                 .select(F.col("root").alias("node"), F.col("lowest").alias("root"))
                 .union(lowest.select("node", F.col("lowest").alias("root"))).distinct())
        stars = stage_table(small, "component-small")
        after = _signature(stars)
        if after == before:
            break
        before = after
    return stars
