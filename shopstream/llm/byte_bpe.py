"""Byte-level BPE encoding and decoding with a contiguous rank array.

A text is split into words by the byte-level pattern; each distinct word is
encoded once per worker.  A short word keeps its parts and the merge ranks of
neighbouring parts in two short arrays: the smallest rank is found by a scan,
the boundary it stands for is deleted, and the ranks beside it are looked up
anew.  Very long words use a heap for the same order of merges.

Token ids travel as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import unicodedata
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from shopstream.llm.texts import free_name

# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_MERGE = sys.maxsize
SHORT_WORD = 256
CACHED_WORDS = 400_000
ID_BITS = 20


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _unsettled_characters() -> re.Pattern:
    """Code points without a class in this Python's Unicode tables; libraries may disagree on them."""
    codes = [c for c in range(0x530, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn"]
    edges = [i for i in range(1, len(codes)) if codes[i] != codes[i - 1] + 1]
    runs = zip([codes[0], *(codes[i] for i in edges)], [*(codes[i - 1] for i in edges), codes[-1]])
    return re.compile("[" + "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in runs) + "]")


class ByteBpe(dict):
    """Maps a word to its packed ids, encoding it on first use; forgets all words when full."""

    def __init__(self, tokenizer_json: bytes):
        super().__init__()
        spec = json.loads(tokenizer_json)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = {vocab[a] << ID_BITS | vocab[b]: rank << ID_BITS | vocab[a + b]
                       for rank, (a, b) in enumerate(pairs)}
        self.byte_ids = [vocab[c] for c, _ in sorted(letters.items(), key=lambda item: item[1])]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.token_bytes |= {i: token.encode() for token, i in added.items()}
        self.added = {token: np.uint32(i).tobytes() for token, i in added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.unsettled = _unsettled_characters()

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode_word(word.encode()), dtype="<u4").tobytes()
        if len(word) < SHORT_WORD:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode_word(self, word: bytes) -> list[int]:
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > SHORT_WORD:
            return self._encode_long(parts)
        rank_of = self.merges.get
        ranks = [rank_of(a << ID_BITS | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            at = ranks.index(best)
            parts[at] = best & ((1 << ID_BITS) - 1)
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] << ID_BITS | parts[at], NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] << ID_BITS | parts[at + 1], NO_MERGE)
        return parts

    def _encode_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, for words too long to scan again and again."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < n:
                pair = parts[at] << ID_BITS | parts[after[at]]
                if (best := self.merges.get(pair)) is not None:
                    heapq.heappush(heap, (best >> ID_BITS, at, best, pair))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, at, best, pair = heapq.heappop(heap)
            if parts[at] < 0 or after[at] >= n or parts[at] << ID_BITS | parts[after[at]] != pair:
                continue
            gone = after[at]
            parts[at], parts[gone] = best & ((1 << ID_BITS) - 1), -1
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            offer(at)
            offer(before[at])
        return [p for p in parts if p >= 0]

    def _plain(self, text: str) -> bytes:
        if text.isascii() or max(text) < "԰" or not self.unsettled.search(text):
            words = WORDS.findall(text)
        else:
            words = [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return b"".join(map(self.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text; added tokens in it are recognised."""
        if not self.added:
            return self._plain(text)
        pieces = self.added_pattern.split(text)
        return b"".join(self.added[p] if i % 2 else self._plain(p) for i, p in enumerate(pieces) if p)

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_tokenizer(tokenizer_json: bytes) -> ByteBpe:
    """One tokenizer per worker process, kept over tasks."""
    return ByteBpe(tokenizer_json)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_token_ids(documents: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the packed token ids of a text column; null texts count as empty.

    A column that has the name ``ids`` already stays; the new one is then numbered.
    """
    tokenizer_json = Path(tokenizer_path).read_bytes()

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(load_tokenizer(tokenizer_json).encode)

    return documents.withColumn(free_name(documents, ids), encode(text))


def with_decoded_text(encoded: DataFrame, tokenizer_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for; null ids give an empty text."""
    tokenizer_json = Path(tokenizer_path).read_bytes()

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(lambda x: load_tokenizer(tokenizer_json).decode(x or b""))

    return encoded.withColumn(text, decode(ids))


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return (doc_id, token_ids, decoded), one row per input row; every text is encoded once.

    Null texts count as empty: no ids, and an empty decoded text.
    """
    tokenizer_json = Path(tokenizer_path).read_bytes()

    @F.pandas_udf("token_ids binary, decoded string")
    def there_and_back(texts: pd.Series) -> pd.DataFrame:
        tokenizer = load_tokenizer(tokenizer_json)
        ids = texts.fillna("").map(tokenizer.encode)
        return pd.DataFrame({"token_ids": ids, "decoded": ids.map(tokenizer.decode)})

    return documents.select("doc_id", there_and_back("text").alias("coded")).select("doc_id", "coded.*")


def encoding_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256), one row per input row.

    A null text counts as empty and has the digests of nothing.
    """
    return round_trip(documents, tokenizer_path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
