"""Corpus preparation in five stages, from raw documents to token ids.

Documents in no known language go, then exact copies, then near copies; the
sources are mixed to their target weights, and the mixed corpus is encoded.
Every stage takes (spark, docs, tables_dir) and returns a DataFrame; it is
written as Parquet and read again as the next stage's documents, so each stage
starts from finished files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm import byte_bpe, exact_dedup, language, mixing, simhash
from shopstream.llm.queries import documents
from shopstream.session import stage_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return language.drop_unknown_languages(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-equal fingerprints."""
    return simhash.drop_near_copies(docs, shingle_words=4, max_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the source mix takes it."""
    return mixing.repeat_to_targets(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed corpus with packed token ids."""
    return byte_bpe.with_token_ids(docs, byte_bpe.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("known_languages", known_languages),
    ("without_exact_copies", without_exact_copies),
    ("without_near_copies", without_near_copies),
    ("mixed_sources", mixed_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
