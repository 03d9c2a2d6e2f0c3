"""Sharding by balanced label propagation.

Documents start in even random shards.  In every round the copies of a text
vote for the shard that holds most of them, and fragments of the text move
there as long as the shard's quota allows; moves are decided for whole
fragments (text, home shard), so a text with any number of copies never costs
more than one row per shard.  At the end each shard keeps documents up to its
exact quota, linked documents first, and the overflow fills the free places of
the others, so row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.texts import text_or_empty
from shopstream.session import stage_table


def number_rows(rows: DataFrame, *order, name: str = "numbered") -> DataFrame:
    """Add ``_number``, the gapless position from 0 in the given global order.

    The rows are range-partitioned and sorted, then written, so that numbers
    stay fixed; partition offsets come from a count per partition.
    """
    sorted_rows = stage_table(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id()), name)
    part = F.shiftright("_place", 33)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    offsets = stage_table(sizes.select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset")), f"{name}-offsets")
    return (sorted_rows.join(offsets, part == F.col("_part"))
            .withColumn("_number", F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_place", "_part", "_offset"))


def propagate(members: DataFrame, shards: int, rounds: int = 5, slack: float = 0.02) -> DataFrame:
    """Move linked members to common shards: (hub, home) -> label.

    ``members`` has one row per document with its ``hub`` (what links it to
    others, null for none) and its ``home`` shard.  A round lets in
    what the quota (1 / shards of the rows, plus ``slack``) leaves free and what
    other documents leave behind.
    """
    pieces = members.where("hub is not null").groupBy("hub", "home").agg(F.count("*").alias("rows"))
    pieces = pieces.withColumn("copies", F.sum("rows").over(Window.partitionBy("hub")))
    moving = stage_table(pieces.where("copies > 1").select("hub", "home", "rows", F.col("home").alias("label")),
                         "shard-pieces")
    everyone = members.count()
    quota = everyone / shards * (1 + slack)
    for turn in range(rounds):
        # only linked rows fill a quota: the others give way at the end
        load = dict(moving.groupBy("label").agg(F.sum("rows")).collect())
        room = F.create_map(*[F.lit(x) for s in range(shards) for x in (s, float(max(0.0, quota - load.get(s, 0))))])
        votes = moving.groupBy("hub", "label").agg(F.sum("rows").alias("votes"))
        best = Window.partitionBy("hub").orderBy(
            (F.col("votes") + F.least(room[F.col("label")], F.col("votes") * 8)).desc(), F.xxhash64("hub", "label"))
        wanted = (votes.withColumn("choice", F.row_number().over(best)).where("choice = 1")
                  .select("hub", F.col("label").alias("wish")))
        asked = moving.join(wanted, "hub").withColumn("moves", F.col("label") != F.col("wish"))
        asked = stage_table(asked, "shard-wishes")
        inflow = dict(asked.where("moves").groupBy("wish").agg(F.sum("rows")).collect())
        outflow = dict(asked.where("moves").groupBy("label").agg(F.sum("rows")).collect())
        if not inflow:
            break
        chance = F.create_map(*[F.lit(x) for s in range(shards) for x in (
            s, min(1.0, max(0.0, quota - load.get(s, 0) + outflow.get(s, 0)) / max(inflow.get(s, 0), 1)))])
        draw = F.pmod(F.xxhash64("hub", "home", F.lit(turn)), F.lit(1 << 20)) / F.lit(float(1 << 20))
        moving = stage_table(asked.select(
            "hub", "home", "rows",
            F.when(F.col("moves") & (draw < chance[F.col("wish")]), F.col("wish")).otherwise(F.col("label")).alias("label")),
            "shard-pieces")
    return moving.select("hub", "home", "label")


def balanced_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot), one row per input row.

    Documents with equal texts are linked.  Shards hold equally many rows, at
    most one apart; slots count from 0 without gaps.  Null texts count as
    empty; rows without doc_id start in a shard drawn from their text.
    """
    text = text_or_empty(F.col("text"))
    digest = F.xxhash64(text)
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        digest.alias("hub"), F.pmod(F.xxhash64("doc_id", digest), F.lit(shards)).cast("int").alias("home"))
    rows = stage_table(rows, "shard-rows")
    labels = propagate(rows, shards)
    linked = rows.join(labels, ["hub", "home"], "left").select(
        "doc_id", "size", "text_crc32", "hub", F.coalesce("label", "home").alias("label"),
        F.col("label").isNull().alias("loose"))
    numbered = number_rows(linked, "label", "loose", "hub", F.col("doc_id"), name="shard-order")
    held = dict(numbered.groupBy("label").count().collect())
    everyone = sum(held.values())
    quota = {s: everyone // shards + (s < everyone % shards) for s in range(shards)}
    first, spare, free, start = {}, {}, [], 0
    overflow = space = 0
    for s in range(shards):
        n = held.get(s, 0)
        first[s], spare[s] = start, overflow
        start += n
        overflow += max(0, n - quota[s])
        if n < quota[s]:
            free.append((space, space + quota[s] - n, s, n))
            space += quota[s] - n
    lookup = lambda values: F.create_map(*[F.lit(x) for s in range(shards) for x in (s, int(values[s]))])[F.col("label")]
    place = F.col("_number") - lookup(first)
    extra = place - lookup(quota) + lookup(spare)
    target = F.when(F.col("_place_in") < F.col("_quota"), F.struct(F.col("label").alias("shard"), F.col("_place_in").alias("slot")))
    for low, high, s, n in free:
        target = target.when((F.col("_extra") >= low) & (F.col("_extra") < high),
                             F.struct(F.lit(s).alias("shard"), (F.col("_extra") - low + n).alias("slot")))
    return (numbered.withColumns({"_place_in": place, "_quota": lookup(quota), "_extra": extra})
            .withColumn("_target", target)
            .select("doc_id", "size", "text_crc32", F.col("_target.shard").alias("shard"),
                    F.col("_target.slot").cast("long").alias("slot")))

