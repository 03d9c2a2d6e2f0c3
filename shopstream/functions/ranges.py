"""Consecutive ranges of an ordering column with a bounded number of rows each.

A scan in order over very many rows (a topic partition, a hot visitor) is cut
into ranges that are scanned side by side.  The cuts are ranks of a sample, so
ranges hold about equally many rows whether the column's values are dense or
sparse, and there are only as many ranges as the rows need.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_ROWS = 4_000_000
SAMPLED_PER_RANGE = 64


def range_cuts(rows: DataFrame, value: Column, range_rows: int = RANGE_ROWS) -> list[float]:
    """Values at which a new range begins; none when one range holds all rows.

    ``rows`` is read twice, so it should be a stored table.  Rows are sampled by
    a hash of the value, 64 for each range.  Rows with one value stay together.
    """
    if rows.count() <= range_rows:
        return []
    share = min(1.0, SAMPLED_PER_RANGE / range_rows)
    drawn = F.pmod(F.xxhash64(value), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    sample = np.sort([r[0] for r in rows.filter(drawn).select(value.cast("double")).collect()])
    return np.unique(sample[:: max(1, round(share * range_rows))][1:]).tolist()


def with_range(rows: DataFrame, value: Column, cuts: list[float], name: str = "_range") -> DataFrame:
    """Add the number of the range that each row's value falls into."""
    if not cuts:
        return rows.withColumn(name, F.lit(0.0))
    finder = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_ranged", outputCol=name)
    return finder.transform(rows.withColumn("_ranged", value.cast("double"))).drop("_ranged")
