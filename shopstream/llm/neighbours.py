"""Approximate nearest neighbours by cross-polytope hashing.

Three rounds of random signs and a fast Hadamard transform act as a random
rotation; a vector hashes to the signed axis nearest to it.  A bucket joins such
a hash with further, coarser ones from other rotations.  These double their
number of axes whenever the table grows twelvefold, so that the share of vectors
compared with a query falls as the table grows.  Several tables of buckets hold
all vectors.  A query probes, in every table, the buckets it lies closest to,
and all vectors found there are ranked by their exact inner product.  Buckets
are compared in blocks of bounded size, each of which returns only its best
rows, and equal vectors are searched once.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import stage_table

TABLES = 16
PROBES = 16
BLOCK_ROWS = 16_384


def joined_axes(vectors: int) -> int:
    """Signed axes that the further hashes of a bucket have together: 2, then 4 from 9,600 vectors, 8 from 115,200, and so on.

    Nearest neighbours get closer as a table grows.  On vectors spread evenly
    over the sphere, twelve times as many make up for twice as many buckets.
    """
    return 2 << max(0, math.floor(math.log(max(vectors, 1) / 800, 12)))


@lru_cache(maxsize=256)
def _signs(table: int, turn: int, width: int) -> np.ndarray:
    return np.random.default_rng((table, turn, width)).choice([-1.0, 1.0], size=(3, width))


def _hadamard(rows: np.ndarray) -> np.ndarray:
    width, step = rows.shape[1], 1
    while step < width:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(rows), width)
        step *= 2
    return rows / np.sqrt(width)


def _closeness(vectors: np.ndarray, table: int, turn: int, axes: int) -> np.ndarray:
    """How close each rotated vector lies to the first ``axes`` signed axes."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    rotated = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    for signs in _signs(table, turn, width):
        rotated = _hadamard(rotated * signs)
    rotated = rotated[:, :axes // 2]
    return np.concatenate((rotated, -rotated), axis=1)


def nearest_buckets(vectors: np.ndarray, table: int, probes: int, joined: int) -> np.ndarray:
    """The buckets of a table closest to each vector, nearest first.

    A bucket is as far as its axes fall short of the nearest ones, in squares.
    """
    full = 2 << max(0, vectors.shape[1] - 1).bit_length()
    buckets, far, turn, left = np.zeros((len(vectors), 1), dtype=np.int64), np.zeros((len(vectors), 1)), 0, full * joined
    while left > 1:
        axes = min(full, left)
        close = _closeness(vectors, table, turn, axes)
        short = (close.max(axis=1, keepdims=True) - close) ** 2
        far = (far[:, :, None] + short[:, None, :]).reshape(len(vectors), -1)
        buckets = (buckets[:, :, None] * axes + np.arange(axes)).reshape(len(vectors), -1)
        best = np.argsort(far, axis=1, kind="stable")[:, :probes]
        far, buckets = np.take_along_axis(far, best, axis=1), np.take_along_axis(buckets, best, axis=1)
        turn, left = turn + 1, left // axes
    return buckets


def _buckets_column(tables: int, probes: int, joined: int):
    """Per vector, the probed buckets of every table as table * 2^40 + bucket."""
    @F.pandas_udf("array<long>")
    def buckets(vectors: pd.Series) -> pd.Series:
        out: list = [None] * len(vectors)
        sizes = vectors.map(len)
        for size in sizes.unique():
            same = np.flatnonzero(sizes == size)
            for at in np.array_split(same, -(-len(same) // 1000)):
                rows = np.array(vectors.iloc[at].tolist(), dtype=np.float64)
                codes = np.concatenate([(t << 40) + nearest_buckets(rows, t, probes, joined) for t in range(tables)], axis=1)
                for i, row in zip(at, codes.tolist()):
                    out[i] = row
        return pd.Series(out, dtype=object)
    return buckets


def _at_least_kth(score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of every score that reaches its row's k-th largest, rounding errors allowed for."""
    if score.shape[1] <= k:
        return np.nonzero(np.ones_like(score, dtype=bool))
    least = -np.partition(-score, k - 1, axis=1)[:, k - 1:k]
    return np.nonzero(score >= least - 1e-9 * np.abs(score).max(axis=1, keepdims=True))


def _best_of_block(k: int):
    def best(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "node": [], "score": []})
        vectors, nodes = np.array(rows["vector"].tolist(), dtype=np.float64), rows["node"].to_numpy()
        found = []
        for start in range(0, len(queries), 512):
            some = queries.iloc[start:start + 512]
            asked = np.array(some["vector"].tolist(), dtype=np.float64)
            who, top = _at_least_kth(asked @ vectors.T, k)
            exact = (asked[who] * vectors[top]).sum(axis=1)
            order = np.lexsort((nodes[top], -exact, who))  # ties at the cut go to the smaller node
            who, top, exact = who[order], top[order], exact[order]
            kept = np.arange(len(who)) - np.searchsorted(who, who) < k
            found.append(pd.DataFrame({"query_id": some["query_id"].to_numpy()[who[kept]], "node": nodes[top[kept]],
                                       "score": exact[kept]}))
        return pd.concat(found)
    return best


def _search(nodes: DataFrame, queries: DataFrame, k: int, tables: int, probes: int, joined: int) -> DataFrame:
    """The k best (query_id, node, score) among all vectors in the probed buckets."""
    size = F.size("vector").alias("width")
    index = nodes.select("node", "vector", size, F.explode(_buckets_column(tables, 1, joined)("vector")).alias("bucket"))
    asked = queries.select("query_id", "vector", size, F.explode(_buckets_column(tables, probes, joined)("vector")).alias("bucket"))
    blocks = lambda side, name: side.groupBy("width", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    # one row per bucket; Spark broadcasts the stored table only if it is small
    parts = stage_table(blocks(index, "row_blocks").join(blocks(asked, "query_blocks"), ["width", "bucket"]), "ann-blocks")
    draw = lambda column, n: F.pmod(F.xxhash64(column), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = (index.join(parts, ["width", "bucket"])
            .select("width", "bucket", "node", "vector", draw("node", "row_blocks").alias("rb"), every("query_blocks").alias("qb")))
    asked = (asked.join(parts, ["width", "bucket"])
             .select("width", "bucket", "query_id", "vector", draw("query_id", "query_blocks").alias("qb"), every("row_blocks").alias("rb")))
    block = ["width", "bucket", "rb", "qb"]
    found = rows.groupBy(*block).cogroup(asked.groupBy(*block)).applyInPandas(
        _best_of_block(k), "query_id long, node long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    return (found.groupBy("query_id", "node").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place"))


def nearest_neighbours(embeddings: DataFrame, is_query, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the k nearest rows found for each query row.

    ``embeddings`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id.  Nearness is the inner product in double precision, ties go to the
    smaller vec_id, and a row is never its own neighbour.  Null vectors, zero
    vectors and vectors with null or non-finite components take no part, nor do
    rows without an id; vectors are compared with those of their own length.
    A query whose buckets hold fewer than k rows is searched in all of them.
    """
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    names = usable.withColumn("place", place).where(F.col("place") <= k + 1)  # a query may be one of them
    nodes = stage_table(names.groupBy("vector").agg(F.collect_set("vec_id").alias("ids"), F.min("vec_id").alias("node")), "ann-nodes")
    queries = stage_table(usable.where(is_query(F.col("vec_id"))).withColumnRenamed("vec_id", "query_id"), "ann-queries")

    def named(found: DataFrame) -> DataFrame:
        pairs = (found.join(nodes.select("node", "ids"), "node")
                 .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
                 .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = stage_table(named(_search(nodes, queries, k + 1, tables, probes, joined_axes(nodes.count()))), "ann-found")
    full = found.where(F.col("rank") == k).select("query_id")
    short = stage_table(queries.join(full, "query_id", "left_anti"), "ann-short")
    if short.isEmpty():
        return found
    return found.join(full, "query_id", "left_semi").union(named(_search(nodes, short, k + 1, 1, 1 << 19, 1)))
