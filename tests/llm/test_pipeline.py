"""The pipeline keeps the documents' columns, whatever they are called, and drops what it should."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.texts import ODD, documents, prose


def test_stages_on_odd_rows(spark, scratch_dir):
    items = [prose(700, 40), prose(701, 30)]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    texts = [prose(i, 120) for i in range(20)] + [prose(3, 120)] * 4 + ODD
    texts[7] += "\n" + items[0]
    docs = documents(spark, texts, row=F.lit(1), size=F.lit("x"), leaks=F.lit(2), id=F.lit(0))
    docs = docs.union(docs.where("doc_id = 5")).withColumn(
        "doc_id", F.when(F.col("doc_id") != 9, F.col("doc_id")))
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == columns
        kept.append(sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect()))
    everyone = sorted([*range(24), 5, -1])
    everyone.remove(9)
    assert kept[0] == everyone
    assert kept[1] == sorted({*range(20), -1} - {9})
    assert kept[2] == sorted({*range(20), -1} - {9, 7})
    assert set(kept[3]) <= set(kept[2])
    assert corpus_pipeline.STAGES[4][1](spark, docs, scratch_dir).count() > 0
