"""Global numbering keeps every row, also where partitions are too large to be sampled whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from licita.operators.common import rank_within, with_position


def test_every_row_of_a_large_table_has_its_position(spark):
    n = 3_000_000
    rows = spark.range(0, n, numPartitions=8).select(((F.col("id") * 7_368_787) % n).alias("value"), F.lit("x").alias("text"))
    placed = with_position(rows, [F.col("value").desc()], partitions=6)
    found = placed.agg(F.count("*"), F.count_distinct("value"), F.sum((F.col("position") != n - F.col("value")).cast("int"))).first()
    assert tuple(found) == (n, n, 0)


def test_ranks_restart_in_each_group(spark):
    rows = spark.createDataFrame([(g, v) for g in ("a", "b", None) for v in range(50)], "g string, v int")
    assert all(r["rank"] == 50 - r.v for r in rank_within(rows, "g", [F.col("v").desc()]).collect())
