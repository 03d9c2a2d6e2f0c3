"""Token ids and counts against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopstream.llm import byte_bpe, token_counts


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = " ▁  \nabcthe e1.,é日\U0001f600in'"
    return (["", "  a", "    x   y ", "\n\n a", "<|endoftext|>", "a<|endoftext|> b<s>", "x" * 3_000, "ab" * 2_000 + " " * 300 + "c",
             "a\x00b", "don't 'll 12 ½", "՘x ࢏1"]
            + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(1_000)])


def test_bpe_matches_the_library(texts):
    path = byte_bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        own = byte_bpe.ByteBpe(file.read())
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids
        assert own.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_every_prefix_count_matches_the_library(texts):
    path = byte_bpe.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        counter = token_counts.PrefixCounter(file.read())
    for text in texts:
        counts = counter.counts(text).tolist()
        assert (counts[-1] if counts else 0) == len(library.encode(text))
    for text in texts[:300]:
        text = text[:50]
        assert counter.counts(text).tolist() == [len(library.encode(text[:i + 1])) for i in range(len(text))]


def test_round_trip_of_odd_rows(documents, odd_rows):
    path = byte_bpe.tokenizer_file("byte_bpe_50k.json")
    found = byte_bpe.encoding_digests(documents(odd_rows), path).collect()
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert sorted(r.decoded_sha256 for r in found) == sorted(digest(t) for _, t in odd_rows)
    assert byte_bpe.encoding_digests(documents([]), path).count() == 0


def test_budget_cut(documents, odd_rows):
    path = byte_bpe.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = dict(odd_rows)
    found = token_counts.count_tokens(documents(odd_rows), path, limit=100).collect()
    assert len(found) == len(odd_rows)
    for r in found:
        text = texts[r.doc_id] or "" if r.doc_id is not None else None
        if text is not None:
            assert r.n_bytes == len(text.encode()) and r.n_tokens == len(library.encode(text))
            assert r.over_limit == (r.n_tokens > 100)
            assert len(library.encode(text[:r.limit_chars])) <= 100
    counts = token_counts.with_prefix_counts(documents([(1, "the cat sat"), (2, None)]), path).collect()
    assert [len(r.prefix_tokens) for r in counts] == [11, 0]
