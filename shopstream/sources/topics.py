"""Readers for the landed topics and stored tables.

Every reader declares its schema.  Batch readers return one row per landed
row; stream readers are the same projection over a file or Kafka source, so
the same downstream code runs on both.  In a landed topic the ordering column
``seq`` comes from the data (``msg_seq``); on a live Kafka topic it is built
from the log's time, partition and offset.  Jobs only compare it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Batch read of a Parquet table with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that has fewer splits than cores across all of them.

    Message decoding is CPU-heavy and runs in the scan's tasks; a topic landed
    as a few large files would otherwise parse on a few cores.  A large input
    already has many more splits than cores and is returned unchanged, so this
    never adds a shuffle at scale.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def click_topic(landed: DataFrame) -> DataFrame:
    """Landed click rows in the fixed topic shape with the ordering column."""
    return landed.select(
        F.col("msg_seq").alias("seq"), "topic_partition", "topic_offset",
        "landed_at", "value")


def change_topic(landed: DataFrame) -> DataFrame:
    """Landed change rows in the fixed topic shape with the ordering column."""
    return landed.select(
        F.col("msg_seq").alias("seq"), "topic_partition", "topic_offset",
        F.col("msg_key").alias("key"), "value")


def read_click_topic(spark: SparkSession, path: str) -> DataFrame:
    return click_topic(spread(read_table(spark, path, schemas.CLICK_LOG)))


def read_change_topic(spark: SparkSession, path: str) -> DataFrame:
    return change_topic(spread(read_table(spark, path, schemas.CHANGE_LOG)))


def stream_landed(spark: SparkSession, path: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed Parquet files as a stream.

    The file source records which files it has read in the query checkpoint,
    so a restarted query resumes after the last committed micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def arrival_order(millis: Column, partition: Column, offset: Column) -> Column:
    """One DECIMAL(38, 0) that orders messages of all partitions by arrival.

    Its digits are the log's time in milliseconds, then six of the partition and
    19 of the offset, so comparing it compares the three one after another.
    """
    digits = F.concat(millis.cast("string"), F.lpad(partition.cast("string"), 6, "0"), F.lpad(offset.cast("string"), 19, "0"))
    return digits.cast("decimal(38,0)")


def stream_kafka(spark: SparkSession, bootstrap: str, topic: str,
                 starting_offsets: str = "latest") -> DataFrame:
    """A live Kafka topic in the landed-table shape.

    ``msg_seq`` follows arrival (:func:`arrival_order`); the Kafka connector
    must be on the class path.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        arrival_order(F.unix_millis("timestamp"), F.col("partition"), F.col("offset")).alias("msg_seq"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("landed_at"),
        F.col("value").cast("string").alias("value"),
    )
