"""Token counts of every prefix of a text, by dynamic programming.

A BPE encoding has a prefix property: drop the last token and what is left is
the encoding of the shorter prefix.  So the last token of every prefix follows
from the prefixes before it, and its token count is one more than that of the
prefix in front of that token.  One pass over a text stores the count at every
prefix; how many tokens a cut text has, or where to cut it for a budget, is
then a lookup instead of another encoding.

Vocabularies are sentencepiece BPE models with byte fallback whose pieces hold
the space mark only at their start, so words are independent and the table of
a repeated word is computed once per worker.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
SHORT_WORD = 63  # its counts fit a byte: four fallback tokens per character at most
CACHED_WORDS = 600_000
CACHED_PAIRS = 1_000_000


class PrefixCounter(dict):
    """Maps a word to the token counts of its prefixes, one byte each."""

    def __init__(self, model: bytes):
        super().__init__()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(pieces.get_piece_size())
                 if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
        self.scores = {pieces.id_to_piece(i): pieces.get_score(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) or ("\n" in p and p != "\n") for p in self.scores):
            raise ValueError("pieces of this vocabulary reach over word ends")
        self.numbers = {piece: number for number, piece in enumerate(self.scores, 1)}
        tails: dict[str, set[int]] = {}
        for piece in self.scores:
            if len(piece) > 2:
                tails.setdefault(piece[-3:], {2}).add(len(piece))
        self.lengths = {tail: sorted(lengths, reverse=True) for tail, lengths in tails.items()}
        self.pairs: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """Plain BPE of a few characters: join the best-scored neighbours, leftmost first."""
        parts = list(text)
        while True:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not joined or (best := max(joined)) == -np.inf:
                return parts
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, last: str, token: str) -> bool:
        """Whether ``token`` stays a token of its own right after ``last``."""
        return self.merge(last + token) == ([last, token] if last else [token])

    def prefix_counts(self, word: str) -> list[int]:
        """Token count of every non-empty prefix of a word.

        The last token of each prefix is kept by number (0: none or bytes);
        only pieces that end like the prefix are tried, the longest first.
        """
        numbers, lengths, pairs = self.numbers, self.lengths, self.pairs
        last, starts, counts = [0], [0], [0]
        for end in range(1, len(word) + 1):
            for size in lengths.get(word[end - 3:end], (2,)) if end > 2 else (2,):
                start = end - size
                if start < 0 or not (number := numbers.get(word[start:end])):
                    continue
                pair = last[start] << 20 | number
                if (known := pairs.get(pair)) is None:
                    if len(pairs) >= CACHED_PAIRS:
                        pairs.clear()
                    before = word[starts[start]:start] if last[start] else ""
                    known = pairs[pair] = self.follows(before, word[start:end])
                if known:
                    break
            else:
                start = end - 1
                number = numbers.get(word[start], 0)
            last.append(number)
            starts.append(start)
            counts.append(counts[start] + (1 if number else len(word[start].encode())))
        return counts[1:]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        table = self[word] = bytes(self.prefix_counts(word))
        return table

    def counts(self, text: str) -> np.ndarray:
        """Token counts of text[:1], text[:2], ... up to the whole text."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        words = WORDS.findall(SPACE + text.replace(" ", SPACE))
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        if lengths.max() <= SHORT_WORD:
            inside = np.frombuffer(b"".join(map(self.__getitem__, words)), dtype=np.uint8).astype(np.int32)
        else:
            inside = np.concatenate([np.frombuffer(self[w], dtype=np.uint8).astype(np.int32) if len(w) <= SHORT_WORD
                                     else np.array(self.prefix_counts(w), dtype=np.int32) for w in words])
        whole = inside[np.cumsum(lengths) - 1]
        return (inside + np.repeat(np.cumsum(whole, dtype=np.int32) - whole, lengths))[1:]


@lru_cache(maxsize=2)
def load_counter(model: bytes) -> PrefixCounter:
    """One counter per worker process, kept over tasks."""
    return PrefixCounter(model)


def with_prefix_counts(documents: DataFrame, model_path: str, text: str = "text", counts: str = "prefix_tokens") -> DataFrame:
    """Add the array of token counts at every prefix; element i belongs to the first i characters."""
    model = Path(model_path).read_bytes()

    @F.pandas_udf("array<int>")
    def all_counts(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(load_counter(model).counts)

    return documents.withColumn(counts, all_counts(text))


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, over_limit, limit_chars), one row per input row.

    ``limit_chars`` is the length of the longest prefix with at most ``limit``
    tokens, in characters.  Null texts count as empty.
    """
    model = Path(model_path).read_bytes()

    @F.pandas_udf("n_tokens long, limit_chars long")
    def totals(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts.fillna(""):
            counts = load_counter(model).counts(text)
            total = int(counts[-1]) if len(counts) else 0
            within = len(counts) if total <= limit else int(np.flatnonzero(counts <= limit).max(initial=-1)) + 1
            found.append((total, within))
        return pd.DataFrame(found, columns=["n_tokens", "limit_chars"], dtype="int64")

    counted = documents.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                               totals("text").alias("t"))
    return counted.select("doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > limit).alias("over_limit"),
                          "t.limit_chars")
