"""Keyed selection and ordering helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from licita.plans.workspace import scratch
from licita.session import checkpoint_root

KEY = ("source", "source_id", "lot_number")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under a total ``order``.

    ``row_number() = 1`` is planned with a partial window group limit before
    the shuffle, so even a key holding a third of all rows sends only one row
    per map partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Attach a 1-based position under a total ``order`` without funnelling rows into one task.

    The rows are range-partitioned and sorted (one shuffle), each partition
    numbers its rows, and a table with one row per partition (its row count)
    gives each partition its offset.  That table's size is bounded by the
    partition count, so it is broadcast.

    The numbered rows are written once, with their partition's number, and
    both the offsets and the result read what was written: a second range
    shuffle would draw other samples and so other bounds.  The input is
    checkpointed first, because sampling the bounds reads it too.
    """
    checkpoint_root(df.sparkSession)
    ranged = (df.checkpoint(eager=True).repartitionByRange(*([partitions] if partitions else []), *order)
              .sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id()))
    schema = StructType([*ranged.schema, StructField("_local", LongType(), False)])

    def number(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        seen = 0
        for b in batches:
            local = pa.array(range(seen + 1, seen + 1 + b.num_rows), pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns, local], [*b.schema.names, "_local"])
            seen += b.num_rows

    path = scratch(df.sparkSession, "positions")
    ranged.mapInArrow(number, schema).write.parquet(path)
    numbered = df.sparkSession.read.schema(schema).parquet(path)
    counts = numbered.groupBy("_pid").agg(F.max("_local").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def evaluated_once(df: DataFrame) -> DataFrame:
    """The same rows, as a boundary that filters are not pushed below.

    Catalyst pushes a filter below a projection by writing the projected
    expressions into the filter, so a filter on an expensive derived column
    (a parsed JSON value, a classification) evaluates it again, and nested
    projections multiply the copies.  Here each row passes through a one-row
    generator: filters on its output stay above it, and the expressions are
    evaluated once, in the projection below.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def rank_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based rank of each row within ``group`` under a total ``order``.

    Rows get a global position from a range-partitioned sort on (group,
    order); a group's rank is its position minus the group's first position.
    Groups are few (the contract feeds, for instance), so their first positions
    are broadcast and no task ever holds a whole group.
    """
    pos = with_position(df, [F.col(group).asc_nulls_first(), *order], name="_pos")
    first = pos.groupBy(F.col(group).alias("_group")).agg(F.min("_pos").alias("_first"))
    return (pos.join(F.broadcast(first), F.col(group).eqNullSafe(F.col("_group")), "left")
            .withColumn(name, (F.col("_pos") - F.col("_first") + 1).cast("int"))
            .drop("_pos", "_first", "_group"))
