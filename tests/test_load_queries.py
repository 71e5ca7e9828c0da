"""Queries that load a table: what they leave in a warehouse folder, also when run again."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraudmart.plans import month
from fraudmart.plans import warehouse as wh
from tests import fixture_bank as bank


def test_a_second_load_replaces_the_first(spark, scratch_dir):
    folder, root = f"{scratch_dir}/in", f"{scratch_dir}/wh"
    drops = bank.raw_inputs(spark)

    def load(damage) -> tuple[int, int]:
        for name, rows in drops.items():
            # Amounts are spoilt on purpose, as if the first drop had been damaged.
            rows = rows.withColumn("amount", damage) if name == "txn_drops" else rows
            rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        loaded = month.stage_transactions(spark, folder, root).count()
        aside = month.quarantine_transactions(spark, folder, root).count()
        assert wh.read(spark, root, "fact_transactions").count() == loaded
        return loaded, aside

    total = drops["txn_drops"].count()
    assert load(F.lit("?")) == (0, total)
    assert load(F.lit("1,00")) == (total, 0)
    cards = month.dim_cards_build(spark, folder, root=root)
    assert cards.count() == month.dim_cards_build(spark, folder, root=root).count() > 0
