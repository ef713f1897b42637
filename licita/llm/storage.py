"""Reading the text tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from licita.plans.workspace import scratch

# Bytes in a batch of large values on its way from a task's Python to Spark.
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new shared folder and read again.

    Later steps then read a small table instead of repeating the work above it,
    also after an executor is lost.  A read table has no partitioning of its own,
    so adaptive execution may split its hot keys when it is joined.
    """
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_parts(rows: Iterator[tuple], schema: pa.Schema, size_of: int) -> Iterator[pa.RecordBatch]:
    """Batches of the rows, closed as soon as column ``size_of`` holds BATCH_BYTES."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[size_of])
        if size >= BATCH_BYTES or len(part) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
