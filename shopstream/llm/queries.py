"""The corpus operators applied to a folder of tables, with production settings.

Every function takes the session and the folder that holds ``documents.parquet``
or ``embeddings.parquet`` and returns the operator's full result.  Tokenizer
files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (byte_bpe, centroids, exact_dedup, hard_negatives, language, mixing, neighbours,
                            personal_data, quality, secrets, sharding, simhash, token_counts)
from shopstream.session import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, with the nearest centroid's cosine as score."""
    return language.predict_languages(documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document and where to cut it for 4,096 tokens."""
    return token_counts.count_tokens(documents(spark, tables_dir), byte_bpe.tokenizer_file("piece_bpe_32k.model"), 4096)


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector."""
    return neighbours.nearest_neighbours(embeddings(spark, tables_dir), lambda vec_id: vec_id % 20 == 0, k=20)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted source mix takes."""
    return mixing.mix_sources(documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 shards with equal row counts that keep copies of a text together."""
    return sharding.balanced_shards(documents(spark, tables_dir), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of texts that are equal but for white space, and the row each group keeps."""
    return exact_dedup.mark_exact_copies(documents(spark, tables_dir))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return byte_bpe.encoding_digests(documents(spark, tables_dir), byte_bpe.tokenizer_file("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secrets.secret_report(documents(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits or fewer."""
    return simhash.near_duplicate_groups(documents(spark, tables_dir), shingle_words=4, max_bits=4)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards, phone numbers and other personal data in every document."""
    return personal_data.personal_data_report(documents(spark, tables_dir))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40 exact integer clusters of the 64-component embeddings after five rounds."""
    return centroids.cluster_vectors(embeddings(spark, tables_dir), clusters=40, turns=5, seed=2, width=64)


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of other labels that score nearly as high as the positives of every hundredth vector.

    The labels of every seventh vector are moved on by one first, as a known share of wrong labels.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(embeddings(spark, tables_dir), lambda vec_id: vec_id % 100 == 0, moved)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return quality.score_documents(documents(spark, tables_dir), labels)
