"""Tables stored in buckets of a key, so that joins on the key leave them where they are.

A join of new rows with a large stored table normally moves both by the key.
Rows of a bucketed table already lie together by it, so only the new rows
travel.  Buckets are known to Spark through its catalog: reading registers the
folder as an external table, and dropping that entry leaves the files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _table_name(path: str) -> str:
    return f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write a table to a new location as one sorted file per bucket of ``key``."""
    name = _table_name(path)
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
    (df.repartition(buckets, key).write.format("parquet").mode("overwrite")
     .bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name))


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int) -> DataFrame:
    """Read what :func:`write_bucketed` wrote, in this or another session."""
    name = _table_name(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)
