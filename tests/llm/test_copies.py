"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd
import xxhash

from shopstream.llm.components import connected_components
from shopstream.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from shopstream.llm.simhash import _bucket_links, drop_near_copies, fingerprint, near_duplicate_groups, near_links


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_copies_match_brute_force(documents):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choice("ab \n") for _ in range(rng.randint(0, 4)))) for i in range(400)]
    rows += [(1000 + i, "one text that a third of all rows share") for i in range(200)]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(normal(text), []).append((-len(text), doc_id))
    for r in mark_exact_copies(documents(rows)).collect():
        text = normal(dict(rows)[r.doc_id])
        assert r.keep_id == min(groups[text])[1] and r.group_size == len(groups[text])
        assert r.kept == (r.doc_id == r.keep_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies_of_odd_rows(documents, odd_rows):
    found = mark_exact_copies(documents(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    kept = [(r.doc_id, r.group_size) for r in found if r.kept]
    assert sorted(kept) == [(3, 4), (5, 4), (6, 1), (7, 1), (8, 1)]
    left = drop_exact_copies(documents(odd_rows))
    assert left.columns == documents(odd_rows).columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 5, 6, 7, 8]
    assert mark_exact_copies(documents([])).count() == 0 and drop_exact_copies(documents([])).count() == 0


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition():
    for text in (None, "", "A b", "a b c d", "É A b c d e f é", "a b c d " * 50, "x" * 5000):
        assert fingerprint(text) == slow_fingerprint(text)


def test_links_connect_everything_within_reach(spark):
    """Random codes, a tight cluster and chains: the same components as all pairs give."""
    rng = np.random.default_rng(3)
    codes = set(map(int, rng.integers(0, 2**64, 300, dtype=np.uint64)))
    for start in list(codes)[:20]:
        for _ in range(12):
            start ^= sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), replace=False))
            codes.add(start)
    centre = 0x0123456789ABCDEF
    codes |= {centre ^ (1 << a) ^ (1 << b) for a in range(24) for b in range(24)}
    codes = sorted(codes)
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, code in enumerate(codes):
        for j in range(i):
            if (code ^ codes[j]).bit_count() <= 4:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    table = spark.createDataFrame([(c,) for c in signed], "code long")
    expected = {}
    for i, code in enumerate(signed):
        expected.setdefault(find(i), set()).add(code)
    for most in (32_768, 40):  # whole buckets, and crowded ones in parts
        links = near_links(table, most=most)
        assert links.count() < 40 * len(codes)
        roots, found = dict(connected_components(links).collect()), {}
        for code in signed:
            found.setdefault(roots.get(code, code), set()).add(code)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_crowded_buckets_stream_through_in_batches():
    """A bucket over several batches leaves whole, and its neighbours are still compared."""
    codes = np.arange(1, 101) << 40
    rows = pd.concat([pd.DataFrame({"mask": 255, "bits": 0, "pair": 0, "code": [2, 3]}),
                      pd.DataFrame({"mask": 255, "bits": 1, "pair": 0, "code": codes}),
                      pd.DataFrame({"mask": 255, "bits": 2, "pair": 0, "code": [4, 5]})])
    for cuts in ([102], [1, 20, 45, 95, 103], [2, 50, 102]):
        batches = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
        out = pd.concat(_bucket_links(4, 30)(iter(batches)))
        assert sorted(out[out["mask"] != 0]["code"]) == sorted(codes)
        assert sorted(sorted(pair) for pair in out[out["mask"] == 0][["a", "b"]].to_numpy().tolist()) == [[2, 3], [4, 5]]


def test_near_copies_of_odd_rows(documents, odd_rows):
    groups = {}
    for r in near_duplicate_groups(documents(odd_rows)).collect():
        groups.setdefault(r.component_id, []).append(r.doc_id)
    assert sorted(groups) == [1, 4, 6, 7, 8]
    assert sorted(groups[1], key=str) == [1, 2, 3, None]
    left = drop_near_copies(documents(odd_rows))
    assert left.columns == documents(odd_rows).columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 4, 6, 7, 8]
    assert near_duplicate_groups(documents([])).count() == 0


def test_texts_under_one_id_are_judged_by_themselves(documents):
    story = " ".join(f"word{i}" for i in range(300))
    rows = [(1, story), (5, story + " end"), (5, "quite another text with words of its own"), (None, story), (None, "no id here at all")]
    left = drop_near_copies(documents(rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], rows[2], rows[4]], key=str)
