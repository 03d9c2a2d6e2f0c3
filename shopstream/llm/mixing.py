"""Mixing sources to target weights with Pareto order sampling.

Every source gets a target number of words.  Whole copies of all its documents
are certain; the rest of the target is filled by a sample without replacement:
each document draws random odds from its own id and text, the odds are divided
by the odds of its inclusion probability, and documents are taken in that
order until the missing words are reached (Rosen's Pareto order sampling, with
the sample size fixed in words).

No source is ever sorted in one task: words are summed in ``bins`` equal steps
of the order, and only the one bin in which a source's sample ends is ranked
row by row, which gives an exact cut per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.texts import WORD_PATTERN, text_or_empty
from shopstream.session import stage_table

SOURCE_WEIGHTS = (5, 2, 1)


def word_count(text):
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def with_sizes(documents: DataFrame, *keep) -> DataFrame:
    """The source, word count and fixed random draw in (0, 1) of every document, and ``keep``."""
    draw = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return documents.select("source", word_count(F.col("text")).alias("_size"), draw.alias("_draw"), *keep)


def source_targets(sized: DataFrame, weights=SOURCE_WEIGHTS, share: float = 1.5,
                   most_copies: int = 2, length_power: float = 0.25) -> DataFrame:
    """Words, target and mean inclusion weight of each source.

    Sources take the weights in turn, by code point order with null last, and
    split ``share`` of all words by weight.  A target stops at ``most_copies``
    times its source's words and the excess goes to the others by weight: the
    common level is the largest of those reached when sources fill up one by
    one, in order of words per weight.
    """
    words = sized.groupBy("source").agg(
        F.sum("_size").alias("source_size"),
        F.sum(F.col("_size") * F.pow("_size", F.lit(length_power))).alias("weighted"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = words.select("*", F.get(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights)))).alias("weight"),
                          (F.col("source_size") * most_copies).cast("double").alias("most"))
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_before = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * share
    levels = ranked.withColumn("level", (total - full_before) / weight_left)
    return levels.select(
        "source", "source_size",
        F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target"),
        F.try_divide("weighted", "source_size").alias("mean_weight"))


def _order(length_power: float):
    """Place in (0, 1) of a document in its source's Pareto order."""
    chance = F.least(F.greatest(
        F.col("share_left") * F.pow("_size", F.lit(length_power)) / F.col("mean_weight"),
        F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = (F.col("_draw") / (1 - F.col("_draw"))) / (chance / (1 - chance))
    return odds / (1 + odds)


def sampling_plan(sized: DataFrame, bins: int = 4096, length_power: float = 0.25, **targets) -> DataFrame:
    """Per source: its target, certain copies, and where its sample ends in the order."""
    sources = source_targets(sized, length_power=length_power, **targets)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (sources.withColumn("copies", F.floor(ratio))
               .withColumn("share_left", ratio - F.col("copies"))
               .withColumn("words_left", F.col("share_left") * F.col("source_size"))
               .withColumnRenamed("source", "_source"))
    sources = stage_table(sources, "mix-targets")
    placed = (sized.where("_size > 0").join(sources, F.col("source").eqNullSafe(F.col("_source")))
              .where("words_left > 0")
              .select("_source", "words_left", "_size", "_draw", _order(length_power).alias("place"))
              .withColumn("bin", F.floor(F.col("place") * bins)))
    steps = placed.groupBy("_source", "words_left", "bin").agg(F.sum("_size").alias("words"))
    upto = Window.partitionBy("_source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    last_bin = (steps.withColumn("before", F.sum("words").over(upto) - F.col("words"))
                .where("before <= words_left and before + words > words_left")
                .select(F.col("_source").alias("edge_source"), F.col("bin").alias("edge_bin"), "before"))
    within = (Window.partitionBy("_source").orderBy("place", "_draw")
              .rowsBetween(Window.unboundedPreceding, 0))
    edge = (placed.join(last_bin, F.col("_source").eqNullSafe(F.col("edge_source")) & (F.col("bin") == F.col("edge_bin")))
            .withColumn("middle", F.col("before") + F.sum("_size").over(within) - F.col("_size") / 2)
            .groupBy("edge_source", "edge_bin")
            .agg(F.max(F.when(F.col("middle") <= F.col("words_left"), F.col("place"))).alias("last_place")))
    ends = edge.select("edge_source", F.coalesce("last_place", F.col("edge_bin") / F.lit(float(bins))).alias("last_place"))
    plan = sources.join(ends, F.col("_source").eqNullSafe(F.col("edge_source")), "left").drop("edge_source")
    return stage_table(plan, "mix-plan")


def with_copies(sized: DataFrame, plan: DataFrame, length_power: float = 0.25) -> DataFrame:
    """Add source_size, target and ``taken_copies`` to every document."""
    taken = F.col("copies") + F.when((F.col("words_left") > 0) & (F.col("_size") > 0)
                                     & (_order(length_power) <= F.col("last_place")), 1).otherwise(0)
    kept = [F.col(f"d.{c}") for c in sized.columns]
    return (sized.alias("d").join(plan, F.col("d.source").eqNullSafe(F.col("_source")))
            .select(*kept, "source_size", "target", taken.cast("int").alias("taken_copies")))


def mix_sources(documents: DataFrame) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken), one row per document.

    ``taken`` counts the words that the mix takes, repeats included.  Null
    texts have no words, and a source without words has target 0; null is a source
    of its own, last in order; repeated rows share their draw and are taken alike.
    """
    sized = stage_table(with_sizes(documents, "doc_id"), "mix-sizes")
    mixed = with_copies(sized, sampling_plan(sized))
    return mixed.select("doc_id", F.col("_size").alias("size"), "source_size", "target",
                        (F.col("_size") * F.col("taken_copies")).alias("taken"))


def repeat_to_targets(documents: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it."""
    small = stage_table(with_sizes(documents), "mix-sizes")
    packed = with_sizes(documents, F.struct(*documents.columns).alias("_row"))
    mixed = with_copies(packed, sampling_plan(small))  # packed, no column can be mistaken for one of the plan
    return (mixed.where("taken_copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("taken_copies"))))
            .select("_row.*"))
