"""Languages, mixing, shards, neighbours, secrets and personal data."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopstream.llm import language, mixing, neighbours, personal_data, queries, secrets, sharding
from shopstream.session import scratch_path

WORDS = {"aa": "kalo mira suno tepa rilo nama".split(), "bb": "schwer krug berg tropf zwirn pfad".split()}


def test_held_out_languages(spark, sf_small):
    found = queries.document_languages(spark, sf_small).join(queries.documents(spark, sf_small), "doc_id").where("held_out").collect()
    assert len(found) > 20 and sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_foreign_and_blank_texts_are_rejected(documents, odd_rows):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(WORDS[lang]) for _ in range(60)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = language.fit_languages(documents(rows))
    asked = documents([(1, "kalo mira nama"), (2, "ҐЖЩ ЮЯФ ЦЧШ " * 40), (3, "12 - !"), (4, None), (5, "zwirn " * 9_000)])
    found = {r.doc_id: r.language for r in language.with_language(asked, model).collect()}
    assert (found[1].lang_pred, found[5].lang_pred) == ("aa", "bb") and not found[1].rejected
    assert found[2].rejected and found[3].lang_pred == found[4].lang_pred == "und"
    assert language.predict_languages(documents(odd_rows)).count() == len(odd_rows)
    assert language.predict_languages(documents([])).count() == 0


def test_a_thousand_labels(documents):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9)) for _ in range(1_000)]
    rows = [(i, f"{words[i % 1_000]} " * 20, f"l{i % 1_000}") for i in range(2_000)]
    model = language.fit_languages(documents(rows))
    assert len(set(model.languages)) == 1_000
    found = language.with_language(documents(rows[:1_000]), model).collect()
    assert sum(r.language.lang_pred == r.lang for r in found) >= 990


def test_a_source_without_words_has_no_share(documents):
    rows = [(i, "a b c d", None, "full") for i in range(50)] + [(100 + i, " \n", None, "blank") for i in range(5)]
    found = {r.doc_id: r for r in mixing.mix_sources(documents(rows)).collect()}
    assert len(found) == 55 and sum(r.taken for r in found.values()) == 300
    assert (found[100].size, found[100].source_size, found[100].target, found[100].taken) == (0, 0, 0.0, 0)


def test_mix_comes_near_its_targets(documents):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), None, rng.choice(["a", "a", "a", "b", "c", None, "é"])) for i in range(3_000)]
    found = mixing.mix_sources(documents(rows)).collect()
    source = {r[0]: r[3] for r in rows}
    taken, target, size = Counter(), {}, Counter()
    for r in found:
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
        assert r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 20.5 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert found == mixing.mix_sources(documents(rows)).collect() or \
        set(found) == set(mixing.mix_sources(documents(rows[::-1])).collect())


def test_mix_of_odd_rows(documents, odd_rows):
    assert mixing.mix_sources(documents(odd_rows)).count() == len(odd_rows)
    assert mixing.mix_sources(documents([])).count() == 0
    assert mixing.repeat_to_targets(documents(odd_rows)).columns == documents(odd_rows).columns


def test_shards_are_even_and_keep_copies_together(documents, odd_rows):
    rows = [(i, f"text {i // 3}") for i in range(600)] + [(i, "shared") for i in range(600, 900)] + odd_rows
    found = sharding.balanced_shards(documents(rows), shards=7).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert len(found) == len(rows) and len(slots) == 7
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    split = sum(len(homes[zlib.crc32(f"text {i}".encode())]) > 1 for i in range(200))
    assert split <= 30
    assert sharding.balanced_shards(documents([])).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1_500, 24))
    vectors[700:760] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(5_000, None), (5_020, [0.0] * 24), (5_040, [float("nan")] * 24), (5_060, [None] * 24), (None, [1.0] * 24), (5_080, [])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, lambda v: v % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1_500, 20))
    assert [v for v, _ in found[0]] == list(range(700, 720))
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({v for v, _ in near} & set(np.lexsort((np.arange(1_500), -scores.round(9)))[:20].tolist()))
        assert len(near) == 20 and all(abs(scores[v] - s) < 1e-9 for v, s in near)
    assert hits >= 0.9 * 20 * len(found)
    few = neighbours.nearest_neighbours(table.where("vec_id < 6"), lambda v: v % 20 == 0).collect()
    assert len(few) == 5
    assert neighbours.nearest_neighbours(table.where("vec_id < 0"), lambda v: v % 20 == 0).count() == 0


def test_fewer_rows_are_compared_as_the_table_grows():
    rng = np.random.default_rng(3)
    shares = []
    for n in (2_000, 20_000):
        vectors = rng.normal(size=(n, 64))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        asked, joined = vectors[:50], neighbours.joined_axes(n)
        met = np.zeros((50, n), dtype=bool)
        for table in range(neighbours.TABLES):
            bucket = neighbours.nearest_buckets(vectors, table, 1, joined)[:, 0]
            probed = neighbours.nearest_buckets(asked, table, neighbours.PROBES, joined)
            met |= (bucket[None, None, :] == probed[:, :, None]).any(axis=1)
        nearest = np.argsort(-(asked @ vectors.T), axis=1)[:, 1:21]
        assert np.take_along_axis(met, nearest, axis=1).mean() >= 0.9
        shares.append(met.mean())
    assert shares[1] < 0.7 * shares[0]


def test_tied_neighbours_go_to_the_smaller_id(spark):
    """Fifty different vectors with the same inner product: the first five stay."""
    rows = [(0, [1.0] + [0.0] * 63)] + [(1 + i, [0.5] + [float(i == j) for j in range(63)]) for i in range(50)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, lambda v: v == 0, k=5, tables=1, probes=256).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 0.5) for i in range(1, 6)]


def test_long_texts_take_time_in_proportion():
    """Made-up texts on which a pattern could start again and again."""
    for find, text in ((secrets.find_secrets, "eyJ-"), (personal_data.find_spans, "+1 415 555 0100 a@b.co Dr Who "),
                       (personal_data.find_spans, "415-555-0100 ")):
        seconds = []
        for size in (1 << 17, 1 << 20):
            start = time.process_time()
            find(text * (size // len(text)))
            seconds.append(time.process_time() - start)
        assert seconds[1] < 24 * seconds[0] + 0.5


def test_secrets_are_scanned_once_per_version(spark, documents, odd_rows):
    # made-up credentials
    text = 'password = "abc" API_KEY: "abcdef12" AKIA' + "A1" * 8 + " " + "0a" * 12 + " token=secret"
    rows = [(10, text), (11, text), *odd_rows]
    ledger = scratch_path(spark, "test-ledger")
    found = {r.doc_id: r for r in secrets.secret_report(documents(rows), ledger).collect()}
    assert (found[10].n_assign, found[10].n_access, found[10].n_hex) == (2, 1, 1)
    assert found[10].spans == found[11].spans and found[1].spans == ""
    size = spark.read.parquet(ledger).count()
    assert size == len({t or "" for _, t in rows})
    again = secrets.secret_report(documents([*rows, (12, "new text")]), ledger)
    assert again.count() == len(rows) + 1 and spark.read.parquet(ledger).count() == size + 1
    assert secrets.secret_report(documents([])).count() == 0


def test_personal_data_against_plain_patterns(documents, odd_rows):
    """The fixed kinds equal a direct reading of their patterns; the rows are made up."""
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "1", "4", ".", "@", "+", "-", " ", "255", "x.y", "(", "é"]) for _ in range(80)) for _ in range(400)]
    texts += ["Call +1 (974) 555-3436, 4111 1111 1111 1111 or a.b@c.example.com at 10.0.0.255", "@" * 2_000, "1" * 20_000]
    for text in texts:
        digits = lambda m: re.sub("[^0-9]", "", m.group())
        plain = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        if len(text) < 10_000:
            plain += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                      if max(map(int, m.group().split("."))) <= 255]
        plain += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                  if 12 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))]
        plain += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        assert sorted(personal_data.find_fixed(text)) == sorted(plain)
    assert personal_data.personal_data_report(documents(odd_rows)).count() == len(odd_rows)
    assert personal_data.personal_data_report(documents([])).count() == 0


def test_labelers_that_agree_are_trusted():
    chance = personal_data.train_classifier(
        ["local_phone yyy-y 1", "local_phone n--nn 1", "person -y--y 1"], np.array([50.0, 50.0, 20.0]))
    assert chance["local_phone yyy-y 1"] > 0.8 > 0.3 > chance["local_phone n--nn 1"]


def test_pipeline(spark, sf_small):
    done = corpus_pipeline.run(spark, sf_small)
    assert {"doc_id", "text", "token_ids"} <= set(done.columns) and done.count() > 100


def test_pipeline_stages_take_odd_rows(spark, documents, odd_rows):
    rows = documents(odd_rows)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, rows, os.path.join("not", "read"))
        assert out.count() >= 0 and set(rows.columns) <= set(out.columns), name
        assert stage(spark, documents([]), "").count() == 0


def test_pipeline_stages_keep_columns_with_clashing_names(spark, documents):
    names = ["language", "target", "copies", "source_size", "last_place", "words_left", "row", "first", "code", "node", "kept", "cut",
             "_language", "_row_key", "row_key", "_size", "_draw", "_near_id", "near_id", "token_ids", "share"]
    text = "kalo mira suno tepa rilo nama"
    rows = documents([(i, f"{text} {i}" * 9, "aa", "s") for i in range(20)]).withColumns({n: F.lit(n) for n in names})
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, rows, "").select(rows.columns).collect()
        assert out and all(r[n] == n for r in out for n in names), name
