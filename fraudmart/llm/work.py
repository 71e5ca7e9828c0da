"""Intermediate tables and Arrow plumbing shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fraudmart.session import new_work_dir


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_batch_columns(df: DataFrame, added: T.StructType,
                       compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``df`` plus the columns that ``compute`` derives from each Arrow batch.

    An input column that has the name of an added one is replaced.
    """
    taken = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in taken]
    schema = T.StructType([f for f in df.schema if f.name in kept] + list(added))
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array(values, field.type) if not isinstance(values, pa.Array)
                   else values.cast(field.type) for values, field in zip(compute(batch), arrow)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in kept] + new, names=kept + arrow.names)

    return df.mapInArrow(run, schema)
