"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

A document's 64-bit fingerprint has a bit set when more than half of its word
shingles' hashes have it set.  Fingerprints that differ in few bits are linked.

Random 64-bit codes lie about 32 bits from any reference, so distances to
pivots alone cannot keep most pairs apart; two codes within ``max_bits`` do
share some of ``max_bits + shared`` bit blocks, though, and only codes that
agree on ``shared`` whole blocks are brought together.  In such a bucket every
code has a row of precomputed Hamming distances to the pivots; pairs whose
largest coordinate difference exceeds ``max_bits`` cannot be near (triangle
inequality) and are discarded, the survivors are compared bit by bit.  Equal
fingerprints are one code, and a bucket yields a spanning forest, never all of
its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.texts import free_name, join_shared
from shopstream.session import stage_table

HASH_SEED = 42
BUCKET_CODES = 32_768
BUCKET = ["mask", "bits", "pair"]
PIVOTS = np.random.default_rng(7).integers(0, 2**64, size=16, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned 64-bit SimHash of one text; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: lowers A-Z, splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())],
                      dtype=">u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65536):
        set_bits += np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, 64 // 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``_code``, the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return documents.withColumn("_code", code("text"))


def _near(codes: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Spanning links (positions) between the codes of one bucket."""
    tables = np.bitwise_count(codes[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.argsort(tables[:, 0], kind="stable")
    codes, tables = codes[order], tables[order]
    left = np.arange(len(codes))
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            low, high = np.searchsorted(tables[left, 0], (tables[at, 0] - max_bits, tables[at, 0] + max_bits + 1))
            some = left[low:high]
            some = some[np.abs(tables[some] - tables[at]).max(axis=1, initial=0) <= max_bits]
            some = some[np.bitwise_count(codes[some] ^ codes[at]) <= max_bits]
            if len(some):
                for other in some.tolist():
                    yield int(order[at]), int(order[other])
                queue.extend(some.tolist())
                left = np.setdiff1d(left, some, assume_unique=True)


def _signed(mask: int) -> int:
    return ((mask & (1 << 64) - 1) ^ 1 << 63) - (1 << 63)


def _bucket_links(max_bits: int, most: int | None):
    """Compare the buckets of a partition sorted by bucket, one bucket in memory at a time.

    A link is a row (a, b, 0, 0).  A bucket of more than ``most`` codes is not
    compared: its codes stream through as rows (0, 0, mask, code).
    """
    limit = most or math.inf

    def settle(rows: pd.DataFrame, crowded: tuple | None) -> pd.DataFrame:
        keys, codes = rows[BUCKET].to_numpy(), rows["code"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))[: len(rows)]).tolist()
        found = []
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            bucket = codes[start:end]
            if end - start > limit or tuple(keys[start]) == crowded:
                found += [(0, 0, keys[start, 0], code) for code in bucket]
            elif end - start > 1:
                found += [(bucket[i], bucket[j], 0, 0) for i, j in _near(bucket.view(np.uint64), max_bits)]
        return pd.DataFrame(np.array(found, dtype=np.int64).reshape(-1, 4), columns=["a", "b", "mask", "code"])

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, crowded = [], None
        for batch in batches:
            if not len(batch):
                continue
            last = tuple(batch[BUCKET].iloc[-1])
            still_open = (batch[BUCKET] == last).all(axis=1)
            if not (still_open.all() and held and tuple(held[0][BUCKET].iloc[0]) == last):
                yield settle(pd.concat([*held, batch[~still_open]]), crowded)
                held = []
            held.append(batch[still_open])
            if last == crowded or sum(map(len, held)) > limit:
                crowded = last
                yield settle(pd.concat(held), crowded)
                held = []
        if held:
            yield settle(pd.concat(held), crowded)
    return links


def _block_masks(max_bits: int, shared: int) -> list[int]:
    """Signed masks of every choice of ``shared`` of the ``max_bits + shared`` bit blocks."""
    edges = np.linspace(0, 64, max_bits + shared + 1).round().astype(int).tolist()
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, shared)]


def near_links(codes: DataFrame, max_bits: int = 4, most: int = BUCKET_CODES) -> DataFrame:
    """From distinct ``code`` return (a, b) links that connect all codes within ``max_bits``.

    A bucket of more than ``most`` codes is cut into parts by a hash of the
    code, and every two parts are compared in a task of their own, so no link
    is lost and no task holds the whole bucket.
    """
    n = codes.count()
    shared = next((k for k in range(1, 8) if 64 * k / (max_bits + k) >= math.log2(max(n, 2))), 8)
    masks = F.array(*[F.lit(m).cast("long") for m in _block_masks(max_bits, shared)])
    bits = F.col("code").bitwiseAND(F.col("mask")).alias("bits")

    def compare(keyed: DataFrame, most: int | None) -> DataFrame:
        return keyed.repartition(*BUCKET).sortWithinPartitions(*BUCKET).mapInPandas(
            _bucket_links(max_bits, most), "a long, b long, mask long, code long")

    keyed = codes.select("code", F.explode(masks).alias("mask")).select("mask", bits, F.lit(0).cast("long").alias("pair"), "code")
    compared = stage_table(compare(keyed, most), "near-links")
    links = compared.where("mask = 0").select("a", "b")
    crowded = compared.where("mask != 0").select("mask", bits, "code")
    if not crowded.isEmpty():
        parts = crowded.groupBy("mask", "bits").agg(F.ceil(2 * F.count("*") / most).alias("parts"))
        part = F.pmod(F.xxhash64("code"), F.col("parts"))
        paired = (crowded.join(parts, ["mask", "bits"])
                  .select("*", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
                  .where("part != other")
                  .select("mask", "bits", F.expr("least(part, other) * parts + greatest(part, other)").alias("pair"), "code"))
        links = links.union(compare(paired, None).select("a", "b"))
    return links.distinct()


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(row, code, first) per input row: its id and text hash, its fingerprint, and its group's first row."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    coded = stage_table(with_fingerprints(documents.select("doc_id", "text"), shingle_words)
                        .select(row.alias("row"), F.col("_code").alias("code")), "fingerprints")
    codes = stage_table(coded.groupBy("code").agg(F.min("row").alias("first")), "fingerprint-codes")
    roots = connected_components(near_links(codes.select("code"), max_bits))
    rooted = codes.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return join_shared(coded, rooted.drop("first").join(firsts, "root").drop("root"), "code", spread="row")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), one row per input row.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the document itself included; null when no
    row of the group has a doc_id.  Null and blank texts have fingerprint zero
    and are linked like any other.
    """
    return _grouped(documents, shingle_words, max_bits).select(
        F.col("row.doc_id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_copies(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group, the one with the smallest doc_id; rows without one come last.

    A document is a doc_id with its text: other texts under the same doc_id
    are judged by themselves, and repeats of a kept row stay with it.
    """
    near_id, near_text = free_name(documents, "near_id"), free_name(documents, "near_text")
    dropped = (_grouped(documents, shingle_words, max_bits).where("row != first")
               .select(F.col("row.doc_id").alias(near_id), F.col("row.text_hash").alias(near_text)).distinct())
    return documents.join(dropped, F.col("doc_id").eqNullSafe(F.col(near_id))
                          & (F.xxhash64("text") == F.col(near_text)), "left_anti")
