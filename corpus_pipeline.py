"""From raw documents to packed training rows, in five stages.

Each stage takes (spark, documents, input folder) and returns the documents that go
on, with their columns unchanged; the last returns packed token ids. ``run`` applies
all stages, and writes out the result of each before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.llm import bpe, leaks, mixing, packing, quality, simhash
from fraudmart.llm.work import settled


def _enveloped(docs: DataFrame, *names: str) -> DataFrame:
    """Each row in one column ``row`` beside the columns an operator needs, so that no column of
    the documents can clash with one that it adds."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *names)


def _named(docs: DataFrame) -> DataFrame:
    """Enveloped rows with an ``id`` made of document id and text; those without an id come last."""
    last = F.lit((1 << 63) - 1)
    return _enveloped(docs, "text", "source").withColumn("id", F.struct(
        F.coalesce("row.doc_id", last).alias("doc_id"), F.xxhash64("text").alias("text"))
        .cast("struct<doc_id: long, text: long>"))  # as read back, so that one shuffle serves both


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and are no outliers of their language and source."""
    return quality.judge(_enveloped(docs, "text", "lang", "source")).where("kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Repeated rows count as one document; documents that share an id are told apart by their text,
    and those without an id come last.
    """
    named = _named(docs)
    groups = simhash.near_duplicates(named, shingle=4, distance=4, key="id")
    first = groups.where("id = component_id").select("id")
    return named.drop("text").join(first, "id", "left_semi").dropDuplicates(["id"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return leaks.with_leaks(_enveloped(docs, "text"), benchmark).where(
        F.size("leaks") == 0).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it.

    Only ids and sizes are mixed; the texts meet their number of copies afterwards. Repeated rows
    count as one document.
    """
    named = _named(docs).withColumn("size", mixing.word_count())
    copies = mixing.mix(named.select("id", "source", "size").dropDuplicates(["id"]), (1, 2, 3),
                        key="id", size="size").where("copies > 0").select("id", "copies")
    return named.select("id", "row").dropDuplicates(["id"]).join(copies, "id").select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def pack_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed rows of 2,048 token ids."""
    return packing.pack_tokens(docs, bpe.vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", pack_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed training rows of the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
