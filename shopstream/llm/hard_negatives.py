"""Hard-negative mining with exact scores from a residue number system.

Scores are inner products of whole-number vectors.  Both matrices are taken
modulo several small primes, so that every product stays exact in fast float32
arithmetic; Chinese remaindering puts the exact signed scores together again.

Rows and anchors are dealt into blocks of bounded size and every pair of blocks
is a task of its own.  One pass finds each anchor's positives, a second one the
negatives whose scores lie in the window below each positive's.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import stage_table

SCALE = 256
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 2_048
EXACT_FLOAT = 1 << 24  # float32 holds every whole number up to here
LONGEST = 1 << 30  # vector length up to which scores fit a long
BLOCK = ["row_block", "anchor_block"]


def moduli(width: int, bound: int) -> list[int]:
    """The fewest primes whose product exceeds 2 x bound and whose residues multiply exactly over ``width`` terms."""
    largest = 2 * math.isqrt(EXACT_FLOAT // width) + 1
    for count in range(1, 64):
        primes, candidate = [], max(3, int((2 * bound + 1) ** (1 / count)) + 1)
        while len(primes) < count:
            if all(candidate % d for d in range(2, math.isqrt(candidate) + 1)):
                primes.append(candidate)
            candidate += 1
        if primes[-1] <= largest:
            return primes
    raise OverflowError(f"{width} components are too many for exact products")


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of int64 matrices whose rows are no longer than LONGEST."""
    norm = lambda rows: float(np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))
    primes = moduli(left.shape[1], int(norm(left) * norm(right) * 1.001) + 1)

    def centred(rows: np.ndarray, p: int) -> np.ndarray:
        return ((rows + p // 2) % p - p // 2).astype(np.float32)

    score, step = np.zeros((len(left), len(right)), dtype=np.int64), 1
    for p in primes:
        residue = (centred(left, p) @ centred(right, p).T).astype(np.int64)
        score += (residue - score) % p * pow(step, -1, p) % p * step  # the digit that mends this remainder
        step *= p
    return np.where(score > step // 2, score - step, score)


def _first(score: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's k largest allowed scores; among equal scores earlier columns come first."""
    lowest = np.iinfo(np.int64).min
    held = np.where(allowed, score, lowest)
    least = np.partition(held, -k, axis=1)[:, -k][:, None] if held.shape[1] > k else lowest
    who, column = np.nonzero(allowed & (held >= least))
    order = np.lexsort((column, -score[who, column], who))
    who, column = who[order], column[order]
    kept = np.arange(len(who)) - np.searchsorted(who, who) < k
    return who[kept], column[kept]


def _compare(k: int, of_anchor, names: list[str]):
    """Best rows of a block for each anchor of a block; ``of_anchor`` yields (allowed pairs, anchor columns to carry)."""
    def best(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({n: [] for n in names})]
        if len(rows) and len(anchors):
            rows = rows.sort_values("vec_id")
            ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"].tolist())
            for start in range(0, len(anchors), 128):
                some = anchors.iloc[start:start + 128]
                score = exact_scores(np.stack(some["vector"].tolist()), vectors)
                same = some["label"].to_numpy()[:, None] == labels
                for allowed, carried in of_anchor(some, ids, same, score):
                    who, column = _first(score, allowed, k)
                    found.append(pd.DataFrame({**{n: c[who] for n, c in carried.items()},
                                               "vec_id": ids[column], "score": score[who, column]}))
        return pd.concat(found)[names]
    return best


def _blocks(rows: DataFrame, anchors: DataFrame, best, schema: str) -> DataFrame:
    """Compare every block of rows with every block of anchors."""
    row_blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    anchor_blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    dealt = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = rows.select("*", dealt(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    right = anchors.select("*", dealt(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"))
    return left.groupBy("width", *BLOCK).cogroup(right.groupBy("width", *BLOCK)).applyInPandas(best, schema)


def mine_hard_negatives(embeddings: DataFrame, is_anchor, label: Column | None = None, positives: int = 5,
                        negatives: int = 5, least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Component x counts as floor(256 x).  ``is_anchor`` is a condition on
    vec_id, ``label`` replaces the label column.  An anchor's positives are its
    best-scoring other rows of the same label; for each of them the best rows of
    other labels are returned whose score is between ``least_percent`` and
    ``most_percent`` of the positive's.  Ties go to the smaller vec_id.  Rows
    with a null id or label, and vectors that are null, empty or hold a null or
    non-finite component or are longer than 2^30 in whole numbers, take no part;
    vectors are compared with those of equally many components.  Rows repeated under one id count once: the smallest
    (label, vector) stays.
    """
    vector = F.col("embedding").cast("array<double>")
    label = F.col("label") if label is None else label
    usable = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"), vector.alias("v"))
              .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0)
                     & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                     & (F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x) < (LONGEST / SCALE) ** 2))
              .select("vec_id", F.struct("label", F.transform("v", lambda x: F.floor(x * SCALE)).alias("vector")).alias("row")))
    rows = stage_table(usable.groupBy("vec_id").agg(F.min("row").alias("row"))
                       .select("vec_id", "row.*", F.size("row.vector").alias("width")), "labelled-vectors")
    anchors = rows.where(is_anchor(F.col("vec_id")))

    def nearest_of_label(some, ids, same, score):
        anchor = some["vec_id"].to_numpy()
        yield same & (anchor[:, None] != ids), {"anchor_id": anchor}

    found = _blocks(rows, anchors, _compare(positives, nearest_of_label, ["anchor_id", "vec_id", "score"]),
                    "anchor_id long, vec_id long, score long")
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    near = stage_table(found.withColumn("place", best("anchor_id")).where(F.col("place") <= positives)
                       .select(F.col("anchor_id").alias("vec_id"), F.struct("vec_id", "score").alias("positive")), "positives")
    asked = stage_table(anchors.join(near.groupBy("vec_id").agg(F.sort_array(F.collect_list("positive")).alias("wanted")), "vec_id")
                        .select("*", "wanted.vec_id", "wanted.score").toDF(*anchors.columns, "wanted", "wanted_ids", "wanted_scores")
                        .drop("wanted"), "anchors-with-positives")

    def in_window(some, ids, same, score):
        for i in range(positives):
            has = (some["wanted_ids"].map(len) > i).to_numpy()
            pick = lambda name: np.array([w[i] if len(w) > i else 0 for w in some[name]], dtype=np.int64)
            goal = pick("wanted_scores")
            window = ((least_percent * goal)[:, None] <= 100 * score) & (100 * score <= (most_percent * goal)[:, None])
            yield has[:, None] & ~same & window, {"anchor_id": some["vec_id"].to_numpy(), "positive_id": pick("wanted_ids"),
                                                  "positive_score": goal}

    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
    found = _blocks(rows, asked, _compare(negatives, in_window, names), ", ".join(f"{n} long" for n in names))
    return (found.withColumn("rank", best("anchor_id", "positive_id")).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
