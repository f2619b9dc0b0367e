"""The jobs over a folder of tables: ``(spark, root)`` to a DataFrame, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.llm import (line_rules, ngram_join, packing, pivot_search, projection_trees, quality, sharding,
                           token_counts, token_files, toxicity, word_table)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/embeddings.parquet")


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose three-word shingles overlap by 90 percent or more."""
    return ngram_join.link_documents(_documents(spark, root), width=3, percent=90)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of two regions with two racks each: places, text sizes and checksums.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty. ``law``
    'key' says that only ``doc_id`` and the tree decide on the shard.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return sharding.shard_documents(_documents(spark, root), sharding.even_tree(16)).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(_documents(spark, root), _labels(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    return quality.score_documents(_documents(spark, root), _labels(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings for every row whose id is divisible by 20."""
    return pivot_search.nearest(_embeddings(spark, root), every=20, k=20)


def near_equal_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.98 or more."""
    return projection_trees.near_duplicates(_embeddings(spark, root), threshold=0.98)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as compressed token blocks and read back."""
    path = token_files.new_folder(spark)
    token_files.write_token_blocks(_documents(spark, root), path, _tokenizer(WORD_TOKENIZER))
    return token_files.token_digests(spark, path)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram pieces of every document."""
    return token_counts.count_tokens(_documents(spark, root), _tokenizer(PIECE_VOCABULARY))


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded through the table of distinct words: token count and digests of both."""
    texts = word_table.round_trip(_documents(spark, root), _tokenizer(WORD_TOKENIZER))
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: each piece's place and a checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, root), _tokenizer(WORD_TOKENIZER))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_line_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it is kept once its bad lines are gone."""
    return line_rules.clean_lines(_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
