"""Line labels by the random field; all texts here are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np

from shopstream.llm import quality, queries


def test_marginals_match_all_label_sequences():
    rng = np.random.default_rng(2)
    texts = ["a b\nC! 1\n\nlorem ipsum", "one", "", "x | y\nx | y", None]
    chains = quality.Chains(texts)
    weights, transitions = rng.normal(size=chains.features.shape[1]), rng.normal(size=(2, 2))
    good, _ = chains.marginals(weights, transitions)
    for document, text in enumerate(texts):
        potential = chains.features[chains.document == document] @ weights
        total, on = 0.0, np.zeros(len(potential))
        for labels in itertools.product((0, 1), repeat=len(potential)):
            chance = np.exp(sum(p for p, y in zip(potential, labels) if y) + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
            total, on = total + chance, on + chance * np.array(labels)
        assert len(potential) == (text or "").count("\n") + 1
        assert np.allclose(good[chains.document == document, 1], on / total)


def test_held_out_quality(spark, sf_mid):
    scored = queries.document_quality(spark, sf_mid).where("held_out")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").where("quality is not null")
    found = scored.join(labels, "doc_id").collect()
    assert len(found) > 50 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    good, bad = ([r.score for r in found if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) >= 0.95
    assert sum(r.predicted == r.quality for r in found) >= 0.93 * len(found)


def test_quality_of_odd_rows(spark, documents, odd_rows):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    rows = [(i, " ".join(word() for _ in range(40)) if i % 2 else f"{word()} | " * 30) for i in range(100, 300)]
    labels = spark.createDataFrame([(i, i % 2, None) for i, _ in rows] + [(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    found = quality.score_documents(documents(rows + odd_rows), labels).collect()
    assert len(found) == len(rows) + len(odd_rows)
    assert sum(r.predicted == r.doc_id % 2 for r in found if r.doc_id and r.doc_id >= 100) >= 195
    assert quality.score_documents(documents([]), labels).count() == 0
    unlabelled = quality.score_documents(documents(odd_rows), labels.limit(0)).collect()
    assert len(unlabelled) == len(odd_rows) and {r.score for r in unlabelled} == {0.5}
    again = quality.with_quality(documents(rows[:2]).withColumnRenamed("score", "quality_score"), quality.fit_quality(documents(rows), labels))
    assert "quality_score_2" in again.columns
