"""Each text operator applied to a folder's ``documents`` table, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.llm import (bpe, credentials, language, leaks, lines, mixing, packing, quality,
                           shards, simhash, substrings)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes; ``grown_shard`` only applies to sharding by key."""
    return shards.shard_by_bytes(_documents(spark, folder), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word SimHash fingerprints differ in four bits at most."""
    found = simhash.near_duplicates(_documents(spark, folder), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and at each prefix of it, and how much of it fits 512 tokens."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return bpe.count_tokens(docs, bpe.vocabulary("byte_bpe_50k.json"), 512).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars", "token_steps")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, live-looking ones told from copied examples."""
    return credentials.scan_secrets(_documents(spark, folder)).drop("found")


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return packing.pack_tokens(_documents(spark, folder), bpe.vocabulary("byte_bpe_50k.tiktoken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document, with the share of its words found in order."""
    docs = _documents(spark, folder).select("doc_id", "text")
    found = leaks.with_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return lines.drop_repeated_chunks(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document, with sources weighted 1, 2, 3 in turn."""
    docs = _documents(spark, folder).select(
        "doc_id", "source", mixing.word_count().alias("size"))
    return mixing.mix(docs, (1, 2, 3), most=3.0, size="size").select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang", "source")
    return quality.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = _documents(spark, folder).select(
        "doc_id", "text", "lang",
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out"))
    vocabulary = bpe.vocabulary("byte_bpe_multi_50k.tiktoken")
    languages, model = language.fit(docs.where(~F.col("held_out")), vocabulary)
    return language.identify(docs.drop("lang"), languages, model, vocabulary).select(
        "doc_id", "held_out", "lang_pred", "score")


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the strings of 100 bytes that come earlier, too."""
    found = substrings.drop_repeated_strings(_documents(spark, folder), length=100)
    return found.select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
