"""Exact duplicate removal by content sort.

Texts are compared without ASCII white space.  Spark samples splitters and
range-partitions the normalised text, sorts each partition externally, and a
window over the sorted rows compares neighbours in full, so equal texts form
runs.  Splitters are the first characters and a hash of the text, so that what
the driver samples doesn't grow with text length.  A text that very many documents share is cut into a bounded number of
runs (``cuts``) by a hash of the document id: its rows spread over partitions,
and only one short row per run and digest meets again when runs are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.texts import free_name, row_key, text_or_empty, without_spaces
from shopstream.session import stage_table


def mark_exact_copies(documents: DataFrame, cuts: int = 64) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256), one row per input row.

    Of equal texts the row with the most code points in its original text
    stays, then the smallest doc_id.  Null texts count as empty; rows without
    a doc_id stay only when no equal text has one; of rows repeated with the
    same doc_id and text exactly one stays.  Other columns are ignored.
    """
    rows = documents.select(
        "doc_id",
        without_spaces(F.col("text")).alias("normal"),
        F.char_length(text_or_empty(F.col("text"))).alias("points"),
        F.pmod(F.xxhash64("doc_id"), F.lit(cuts)).alias("cut"))
    rows = rows.withColumns({"head": F.left("normal", F.lit(16)), "hash": F.xxhash64("normal")})
    in_order = Window.partitionBy("head", "hash", "cut", "normal").orderBy(F.desc("points"), F.col("doc_id").asc_nulls_last())
    run = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_runs = rows.repartitionByRange("head", "hash", "cut").select(
        "doc_id", "cut",
        F.row_number().over(run).alias("position"),
        F.lead("cut").over(in_order).isNull().alias("ends_run"),
        F.first(F.struct((-F.col("points")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"),
                         F.col("doc_id").alias("doc_id"))).over(run).alias("best"),
        F.sha2("normal", 256).alias("text_sha256"))
    staged = stage_table(in_runs, "exact-runs")
    # the last row of a run knows its length and its best row; only these meet the other runs of their text
    text = Window.partitionBy("text_sha256")
    runs = staged.where("ends_run").select(
        "text_sha256", "cut", F.sum(F.col("position").cast("long")).over(text).alias("group_size"), F.min("best").over(text).alias("winner"))
    return staged.join(runs, ["text_sha256", "cut"]).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        ((F.col("position") == 1) & (F.col("best") == F.col("winner"))).alias("kept"),
        "text_sha256")


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns unchanged."""
    name = free_name(documents, "row_key")
    key = row_key(F.col("doc_id"), F.sha2(without_spaces(F.col("text")), 256))
    kept = (mark_exact_copies(documents).where("kept")
            .select(row_key(F.col("doc_id"), F.col("text_sha256")).alias(name)))
    return documents.withColumn(name, key).join(kept, name, "left_semi").dropDuplicates([name]).drop(name)
