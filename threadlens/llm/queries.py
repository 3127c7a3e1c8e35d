"""The operators applied to whole tables of a folder, with digests of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import byte_bpe, language_id, language_model, near_duplicates, nearest, repeated_bytes
from threadlens.llm import contamination as benchmark_passages
from threadlens.llm import personal_data as personal
from threadlens.llm import repeated_words, secret_scan, sharding, token_alignment
from threadlens.llm.tables import table


def language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    found = language_id.identify(docs, language_id.learn(docs, ~held_out))
    held_out = F.crc32(F.coalesce(F.col("id").cast("string"), F.lit(""))) % 4 == 2
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Placement of all documents over eight equal shards, and over nine."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), dict.fromkeys(range(8), 1.0),
                                      dict.fromkeys(range(9), 1.0))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), "grown_shard")


def bpe_round_trip(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(ranks_path or byte_bpe.default_ranks_path())
    coded = byte_bpe.encode_documents(table(spark, folder, "documents"), ranks)
    return coded.select(F.col("id").alias("doc_id"), F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-word passages that an earlier one holds."""
    kept = repeated_words.remove_repeated_words(table(spark, folder, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    kept = repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed",
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one kept of each."""
    groups = near_duplicates.near_duplicates(table(spark, folder, "documents"))
    return groups.withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all others."""
    found = nearest.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("found_id", "vec_id")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = benchmark_passages.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "n_near")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    found = personal.find_personal_data(table(spark, folder, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {i})) as long)").alias(f"n_{kind}")
              for i, kind in enumerate(personal.KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts,
                        F.sha2(personal.described("base"), 256).alias("base_sha256"),
                        personal.described("spans").alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a word-pair model of the whole corpus finds each document."""
    return language_model.score_documents(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "log_score")


def token_alignment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level BPE and a vocabulary of pieces cut every document, and which of their tokens go together."""
    found = token_alignment.align(table(spark, folder, "documents"), token_alignment.default_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and other secrets in every document."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {i})) as long)").alias(f"n_{kind}")
              for i, kind in enumerate(secret_scan.KINDS[:3])]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(secret_scan.described("base"), 256).alias("base_sha256"),
                        secret_scan.described("spans").alias("spans"))
