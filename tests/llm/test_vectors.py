"""Clusters and hard negatives against brute force."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from shopstream.llm import centroids, hard_negatives

ODD = [(5_000, None, 1), (5_100, [0.5] * 63 + [None], 1), (5_200, [0.5] * 63 + [float("nan")], 1), (5_300, [0.1] * 3, 1),
       (5_400, [], 1), (None, [0.5] * 64, 1), (5_500, [float("inf")] * 64, 2), (5_600, [0.25] * 64, None), (5_700, [1e200] * 64, 1)]


@pytest.fixture(scope="module")
def table(spark):
    def build(rows):
        return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, vector string")
    return build


def sample(n, seed=1):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, 64)).round(3) / 4
    vectors[n // 2: n // 2 + n // 4] = vectors[0]  # one vector that a quarter of all rows share
    return [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]


def whole(vector):
    return [math.floor(256 * x) for x in vector]


def slow_clusters(rows, k, turns, seed):
    kept = [(i, np.array(whole(v))) for i, v, _ in rows]
    kept.sort(key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in kept[:k]]

    def nearest(v):
        return min((int(((v - c) ** 2).sum()), j) for j, c in enumerate(centres))

    for _ in range(turns):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centres = [sum(members[j]) // len(members[j]) if members[j] else c for j, c in enumerate(centres)]
    return {i: nearest(v) for i, v in kept}, [",".join(map(str, c.tolist())) for c in centres]


def test_clusters_match_brute_force(table):
    rows = sample(400)
    found = centroids.cluster_vectors(table(rows + ODD[:7]), clusters=12, turns=3).collect()
    expected, centres = slow_clusters(rows, 12, 3, 2)
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected and len(found) == 400
    inertia = defaultdict(int)
    for distance, cluster in expected.values():
        inertia[cluster] += distance
    for r in found:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(centres[r.cluster].encode()).hexdigest()


def test_search_takes_the_smaller_number_of_tied_centroids():
    rng = np.random.default_rng(3)
    centres = rng.integers(-2, 3, size=(30, 3))
    rows = rng.integers(-3, 4, size=(2_000, 3))
    cluster, distance = centroids.orchard_nearest(rows, centres)
    every = ((rows[:, None] - centres) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_and_no_vectors(table):
    assert centroids.cluster_vectors(table([])).count() == 0 == centroids.cluster_vectors(table(ODD[:4])).count()
    few = centroids.cluster_vectors(table([(1, [0.5] * 64, 1), (1, [0.5] * 64, 1), (2, [0.0] * 64, 1)])).collect()
    assert sorted((r.vec_id, r.distance) for r in few) == [(1, 0), (1, 0), (2, 0)]


def test_scores_are_exact():
    rng = np.random.default_rng(4)
    for width, size in ((1, 10 ** 8), (64, 300), (64, 10 ** 7), (1_000, 50_000)):
        a, b = (rng.integers(-size, size, size=(20, width)) for _ in "ab")
        assert (hard_negatives.exact_scores(a, b) == a @ b.T).all()
    assert (hard_negatives.exact_scores(np.zeros((2, 3), dtype=np.int64), np.ones((1, 3), dtype=np.int64)) == 0).all()


def slow_negatives(rows):
    kept = [(i, np.array(whole(v)), label) for i, v, label in rows]
    for anchor, a, label in kept:
        if anchor % 10:
            continue
        scored = sorted((-int(a @ v), i, other) for i, v, other in kept if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            for rank, (negative_score, negative, _) in enumerate(window[:5], 1):
                yield anchor, positive, rank, negative, -score, -negative_score


@pytest.mark.parametrize("blocks", [(16_384, 2_048), (60, 9)])
def test_negatives_match_brute_force(table, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks[1])
    rows = sample(300, seed=5)
    found = hard_negatives.mine_hard_negatives(table(rows + rows[:3] + ODD), lambda v: v % 10 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(slow_negatives(rows)) and found
    assert hard_negatives.mine_hard_negatives(table([]), lambda v: v % 10 == 0).count() == 0
