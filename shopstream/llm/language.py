"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed letter n-grams.  Every
language has several centroids, found by clustering a bounded sample of
labelled documents, and a text gets the language of the centroid with the
largest cosine.  A text too far from its nearest centroid for its length is
rejected: the least similarity that sample snippets of the same length show,
less a margin, is the limit.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.texts import free_name
from shopstream.session import stage_table

FEATURES = 4096
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 400
BROADCAST_LABELS = 100_000
CENTROIDS = 4
MARGIN = 0.5
SNIPPETS = (4, 8, 16, 32, 64, 128, 256, 1024)
#: Odd multipliers that spread n-grams of one, two and three letters over the features.
SPREAD = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of every code point, a space for everything else."""
    table = np.full(sys.maxunicode + 1, 32, dtype=np.uint64)
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(c := chr(code))[0] == "L":
            table[code] = ord(c.lower()[0])
    return table


def letter_codes(text: str | None) -> np.ndarray:
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype=np.uint32)
    return _letters()[codes]


def ngram_counts(codes: np.ndarray) -> np.ndarray:
    """Counts of hashed one- to three-letter n-grams; a blank joins a word's ends, blanks alone are skipped."""
    codes = np.concatenate(([32], codes, [32])).astype(np.uint64)
    counts = np.zeros(FEATURES)
    hashed, last = np.zeros(len(codes), dtype=np.uint64), codes
    for size in range(3):
        if size:
            hashed, last = hashed[:-1], codes[size:]
        hashed = (hashed * np.uint64(31) + last) * SPREAD[size]
        wanted = (codes[: len(hashed)] != 32) | (last != 32)
        if size == 2:
            wanted &= codes[1:-1] != 32
        counts += np.bincount(((hashed[wanted] >> np.uint64(20)) % np.uint64(FEATURES)).astype(np.int64),
                              minlength=FEATURES)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, groups: int, turns: int = 10) -> np.ndarray:
    """Spherical k-means from evenly spaced starting rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(groups, len(vectors))).astype(int)]
    for _ in range(turns):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.array([_unit(vectors[nearest == k].sum(axis=0)) if (nearest == k).any() else centres[k]
                            for k in range(len(centres))])
    return centres


class LanguageModel:
    """Centroids, their languages, feature weights and similarity limits by length."""

    def __init__(self, languages: list[str], centroids: np.ndarray, idf: np.ndarray, limits: np.ndarray):
        self.languages, self.centroids, self.idf, self.limits = languages, centroids, idf, limits

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        found = []
        for start in range(0, len(texts), 256):
            codes = [letter_codes(t) for t in texts.iloc[start:start + 256]]
            letters = np.array([int((c != 32).sum()) for c in codes])
            vectors = _unit(np.log1p(np.array([ngram_counts(c) for c in codes])) * self.idf).astype(np.float32)
            if len(self.languages):
                similar = vectors @ self.centroids.T
                best, score = similar.argmax(axis=1), similar.max(axis=1).clip(0, 1)
                names = np.array(self.languages, dtype=object)[best]
            else:
                names, score = np.full(len(codes), UNKNOWN, dtype=object), np.zeros(len(codes))
            far = score < self.limits[np.searchsorted(SNIPPETS, letters, side="right")]
            blank = letters == 0
            found.append(pd.DataFrame({"lang_pred": np.where(blank, UNKNOWN, names),
                                       "score": np.where(blank, 0.0, score).astype(float),
                                       "rejected": far | blank | (len(self.languages) == 0)}))
        return pd.concat(found) if found else pd.DataFrame({"lang_pred": [], "score": [], "rejected": []})


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` rows of each language, drawn by a hash of the row.

    A share of each language somewhat above the bound is drawn first, so only
    a bounded number of texts is sorted.
    """
    shares = stage_table(labelled.groupBy("lang").agg(
        (F.lit(1.5 * per_language + 50) / F.count("*")).alias("share")), "language-shares")
    if shares.count() <= BROADCAST_LABELS:
        shares = F.broadcast(shares)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    some = labelled.withColumn("draw", draw).join(shares, "lang").where("draw < share")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    return some.withColumn("place", place).where(F.col("place") <= per_language)


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Fit on (doc_id, text, lang) rows; rows with null text or label are left out.

    The fit reads a sample of at most ``per_language`` whole texts per label.
    Languages are clustered in parallel, one bounded sample each; the model
    holds 16 KB per centroid.  Without any labelled row every text is rejected as ``und``.
    """
    sample = stage_table(_sample(labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang"),
                                 per_language).select("lang", "text", "draw"), "language-sample")

    def document_frequency(batches):
        seen, rows = np.zeros(FEATURES), 0
        for batch in batches:
            for text in batch["text"]:
                seen += ngram_counts(letter_codes(text)) > 0
            rows += len(batch)
        yield pd.DataFrame({"feature": np.arange(FEATURES + 1), "rows": np.append(seen, rows).astype(np.int64)})

    frequency = np.ones(FEATURES + 1)
    for feature, rows in (sample.select("text").mapInPandas(document_frequency, "feature int, rows long")
                          .groupBy("feature").agg(F.sum("rows")).collect()):
        frequency[feature] = rows
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 0.05

    def fit_one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "text"])
        codes = [c for c in map(letter_codes, rows["text"]) if (c != 32).any()]
        if not codes:
            return pd.DataFrame({"lang": [], "centroid": [], "limits": []})
        centres = _cluster(_unit(np.log1p(np.array([ngram_counts(c) for c in codes])) * idf), centroids)
        limits = []
        for size in SNIPPETS:
            pieces = [c[(len(c) - size) // 2:][:size] for c in codes if len(c) >= size]
            near = [float((_unit(np.log1p(ngram_counts(p)) * idf) @ centres.T).max()) for p in pieces
                    if (p != 32).sum() >= size // 2]
            limits.append(min(near, default=1.0))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centres), "limits": [limits] * len(centres)})

    fitted = sorted(sample.groupBy("lang").applyInPandas(
        fit_one, "lang string, centroid array<float>, limits array<double>").collect(), key=lambda r: (r[0], r[1]))
    least = np.array([r[2] for r in fitted]).reshape(-1, len(SNIPPETS)).min(axis=0, initial=1.0)
    known = np.where(least < 1, least, 0.0)  # sizes that no sample text reaches take the limit of shorter ones
    limits = np.concatenate(([0.0], np.maximum.accumulate(known) * MARGIN))
    return LanguageModel([r[0] for r in fitted], np.array([r[1] for r in fitted], dtype=np.float32), idf, limits)


def with_language(documents: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """Add the column ``name``: struct of lang_pred, score (cosine, 0 to 1) and rejected.

    Null texts and texts without a letter are ``und``, score 0 and rejected.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return documents.withColumn(name, predict("text"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def predict_languages(documents: DataFrame) -> DataFrame:
    """Return (doc_id, held_out, lang_pred, score, rejected), one row per input row.

    Null texts and texts without a letter are ``und`` with score 0; a row
    without doc_id is never held out.
    """
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))))
    return with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")


def drop_unknown_languages(documents: DataFrame) -> DataFrame:
    """The documents whose language is recognised, all columns unchanged."""
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))))
    name = free_name(documents, "language")
    return with_language(documents, model, name).where(~F.col(f"{name}.rejected")).drop(name)
