"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its potential depends on features of the line and
of the lines before and after it; a transition matrix ties neighbouring labels
together.  Forward-backward gives each line's probability of being good, and a
document's quality is their mean, weighted by line length and calibrated on the
training documents.

The field is trained on whole documents: all lines of a training document
carry its label.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.texts import free_name
from shopstream.session import stage_table

SAMPLE_DOCUMENTS = 4_000
SAMPLE_LINES = 1_000
SAMPLE_CHARACTERS = 100_000
LEAST_SCORE = 0.3
CLASSES = ("lower", "upper", "digit", "space", "stop", "comma", "shout", "symbol")
#: Shares of the character classes, then length, words, word length, distinct words, short words, repeat of the line before.
WIDTH = len(CLASSES) + 6


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Position in CLASSES of every code point."""
    kinds = {"L": 0, "M": 0, "N": 2, "Z": 3, "C": 3}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], 7) for c in range(sys.maxunicode + 1)], dtype=np.int8)
    table[[c for c in range(0x590) if chr(c).isupper()]] = 1
    for kind, characters in ((4, ".?:"), (5, ",;'\"-()"), (6, "!")):
        table[[ord(c) for c in characters]] = kind
    return table


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and length of every line; an empty text is one empty line."""
    text = text or ""
    lines = text.split("\n")
    length = np.array([len(line) + 1 for line in lines])
    codes = np.frombuffer((text + "\n").encode("utf-32-le", "replace"), dtype=np.uint32)
    kinds = _character_classes()[codes]
    starts = np.cumsum(length) - length
    shares = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(len(CLASSES))], axis=1) / length[:, None]
    words = [line.split() for line in lines]
    counts = np.array([[len(w), len(set(w)), sum(map(len, w)), sum(len(x) < 4 for x in w)] for w in words], dtype=float)
    n = np.maximum(counts[:, 0], 1)
    again = np.array([0.0, *(a == b for a, b in zip(lines, lines[1:]))])
    return np.column_stack((shares, np.log(length) / 5, np.log1p(counts[:, 0]) / 5, np.minimum(counts[:, 2] / n, 40) / 10,
                            counts[:, 1] / n, counts[:, 3] / n, again)), length


class Chains:
    """Lines of many documents, laid out so that all chains take each step together.

    Documents are ordered by falling line count; step t holds line t of the
    first ``active[t]`` of them.
    """

    def __init__(self, texts):
        parts = [line_features(t) for t in texts]
        sizes = np.array([len(length) for _, length in parts], dtype=np.int64)
        self.order = np.argsort(-sizes, kind="stable")
        self.active = (len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right"))
        document = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(document)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = np.empty(len(sizes), dtype=np.int64)
        place[self.order] = np.arange(len(sizes))
        by_step = np.lexsort((place[document], step))
        plain = np.concatenate([f for f, _ in parts]) if parts else np.zeros((0, WIDTH))
        first, last = step == 0, np.append(document[1:] != document[:-1], True)[: len(document)]
        before = np.where(first[:, None], 0.0, np.roll(plain, 1, axis=0))
        after = np.where(last[:, None], 0.0, np.roll(plain, -1, axis=0))
        self.features = np.column_stack((plain, before, after, first, last, np.ones(len(plain))))[by_step]
        self.length = np.concatenate([n for _, n in parts])[by_step].astype(float) if parts else np.zeros(0)
        self.document = document[by_step]
        self.offsets = np.concatenate(([0], np.cumsum(self.active)))

    def marginals(self, weights: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of (bad, good) per line, and of each pair of neighbouring labels summed over all lines."""
        node = np.column_stack((np.zeros(len(self.features)), self.features @ weights))
        node = np.exp(node - node.max(axis=1, keepdims=True))
        pair = np.exp(transitions)
        forward, backward = np.empty_like(node), np.ones_like(node)
        steps = [slice(a, b) for a, b in zip(self.offsets, self.offsets[1:])]
        for t, here in enumerate(steps):
            reached = node[here] if t == 0 else (forward[steps[t - 1]][: self.active[t]] @ pair) * node[here]
            forward[here] = reached / reached.sum(axis=1, keepdims=True)
        together = np.zeros((2, 2))
        for t in range(len(steps) - 1, 0, -1):
            here, n = steps[t], self.active[t]
            onward = node[here] * backward[here]
            reached = onward @ pair.T
            start = self.offsets[t - 1]
            both = forward[start:start + n, :, None] * pair * onward[:, None, :]
            together += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[start:start + n] = reached / reached.sum(axis=1, keepdims=True)
        line = forward * backward
        return line / line.sum(axis=1, keepdims=True), together

    def quality(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Mean probability of a good line per document, weighted by line length."""
        good = self.marginals(weights, transitions)[0][:, 1]
        total = np.bincount(self.document, self.length, minlength=len(self.order))
        return np.bincount(self.document, self.length * good, minlength=len(self.order)) / total


def train_field(texts, labels, turns: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> dict[str, np.ndarray]:
    """Fit potentials and transitions by gradient ascent on the labels' likelihood, then calibrate."""
    chains, labels = Chains(texts), np.asarray(labels, dtype=np.int64)
    said = labels[chains.document]
    linked = np.zeros((2, 2))
    for label in (0, 1):  # neighbours share their document's label
        linked[label, label] = (said == label).sum() - (labels == label).sum()
    model = np.zeros(chains.features.shape[1] + 4)
    speed, spread = np.zeros_like(model), np.zeros_like(model)
    for turn in range(1, turns + 1):
        line, together = chains.marginals(model[:-4], model[-4:].reshape(2, 2))
        gradient = np.concatenate((chains.features.T @ (said - line[:, 1]), (linked - together).ravel()))
        gradient = gradient / max(1, len(said)) - penalty * model
        speed, spread = 0.9 * speed + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        model += rate * (speed / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-8)
    mean = chains.quality(model[:-4], model[-4:].reshape(2, 2)) if len(labels) else np.zeros(0)
    return {"weights": model[:-4], "transitions": model[-4:], "calibration": _calibrate(mean, labels)}


def _odds(share: np.ndarray) -> np.ndarray:
    share = share.clip(1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def _calibrate(mean: np.ndarray, labels: np.ndarray, turns: int = 50) -> np.ndarray:
    """Slope and offset that turn the odds of a document's mean into the odds of label 1 (Newton's method)."""
    line, inputs = np.array([1.0, 0.0]), np.column_stack((_odds(mean), np.ones(len(mean))))
    for _ in range(turns):
        chance = 1 / (1 + np.exp(-(inputs @ line).clip(-30, 30)))
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(2)
        line = line + np.linalg.solve(bend, inputs.T @ (labels - chance) - (line - [1.0, 0.0]))
    return line


def score_texts(texts, model: dict[str, np.ndarray]) -> np.ndarray:
    """Probability that each text is of good quality."""
    if not len(texts):
        return np.zeros(0)
    mean = Chains(texts).quality(model["weights"], model["transitions"].reshape(2, 2))
    slope, offset = model["calibration"]
    return 1 / (1 + np.exp(-(slope * _odds(mean) + offset).clip(-700, 700)))


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> dict[str, np.ndarray]:
    """Train on (doc_id, text) documents and (doc_id, quality) labels of 0 or 1.

    About ``sample`` labelled documents are drawn by a hash of their id; texts
    of more than 1,000 lines or 100,000 characters are scored like any other
    but not trained on.  Without labelled documents every score is 0.5.
    """
    known = stage_table(labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
                        .agg(F.max("quality").cast("int").alias("quality")), "quality-labels")
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # the draw holds about ``sample`` short rows, however many labels there are
    rows = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
            .where((F.char_length("text") <= SAMPLE_CHARACTERS) & (F.regexp_count("text", F.lit("\n")) < SAMPLE_LINES)))

    def train(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        return pd.DataFrame({name: [value] for name, value in train_field(group["text"], group["quality"]).items()})

    found = rows.groupBy().applyInPandas(
        train, "weights array<double>, transitions array<double>, calibration array<double>").collect()
    if found:
        return {name: np.array(value) for name, value in found[0].asDict().items()}
    return {"weights": np.zeros(3 * WIDTH + 3), "transitions": np.zeros(4), "calibration": np.array([1.0, 0.0])}


def with_quality(documents: DataFrame, model: dict[str, np.ndarray], text: str = "text", name: str = "quality_score") -> DataFrame:
    """Add the quality score, 0 to 1, of every whole text; null texts count as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [score_texts(texts.iloc[i:i + 512], model) for i in range(0, len(texts), 512)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return documents.withColumn(free_name(documents, name), score(text))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Return (doc_id, held_out, score, predicted), one row per input row.

    ``predicted`` is 1 from a score of ``least``.  Null texts count as empty
    and are scored as one empty line; a row without doc_id is never held out.
    """
    model = fit_quality(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = with_quality(documents.select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         F.when(F.col("score") >= least, 1).otherwise(0).alias("predicted"))
