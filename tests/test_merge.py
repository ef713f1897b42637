"""Keyed merges and ordering helpers checked against brute-force Python on built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from licita.operators.common import first_per_key, rank_within, with_position
from licita.operators.merge import cascade_delete, insert_if_absent, upsert

CLOCK = dt.datetime(2026, 1, 1)


def brute_upsert(target, batch):
    """Per key the row with the greatest arrival wins; on a tie the batch row wins."""
    best = {}
    for src, rows in (("t", target), ("b", batch)):
        for k, v, arr in rows:
            cur = best.get(k)
            cand = (arr if arr is not None else -1, 1 if src == "b" else 0, v, arr, src)
            if cur is None or cand[:2] > cur[:2]:
                best[k] = cand
    return sorted((k, c[2], c[3], CLOCK if c[4] == "b" else None) for k, c in best.items())


def test_upsert_matches_brute_force_with_repeats_and_hot_key(spark):
    rnd = random.Random(7)
    # One hot key carries about a third of the batch.
    batch = [("hot" if rnd.random() < 0.33 else f"k{rnd.randrange(40)}", f"v{i}", i) for i in range(300)]
    batch += batch[:20]  # a re-delivered slice
    target = [(f"k{i}", f"old{i}", rnd.choice([None, 50, 500])) for i in range(0, 60, 2)]
    schema = "k string, v string, arr int"
    tdf = spark.createDataFrame(target, schema).withColumn("last_synced_at", F.lit(None).cast("timestamp_ntz"))
    bdf = spark.createDataFrame(batch, schema)
    got = upsert(tdf, bdf, CLOCK, keys=("k",), order_col="arr", columns=("k", "v", "arr", "last_synced_at"))
    rows = sorted((r.k, r.v, r.arr, r.last_synced_at) for r in got.collect())
    assert rows == brute_upsert(target, batch)


def test_upsert_twice_changes_nothing_but_sync_time(spark):
    schema = "k string, v string, arr int"
    batch = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", None, 3)], schema)
    empty = spark.createDataFrame([], schema).withColumn("last_synced_at", F.lit(None).cast("timestamp_ntz"))
    cols = ("k", "v", "arr", "last_synced_at")
    once = upsert(empty, batch, CLOCK, keys=("k",), order_col="arr", columns=cols)
    later = dt.datetime(2026, 2, 1)
    twice = upsert(once, batch, later, keys=("k",), order_col="arr", columns=cols)
    assert sorted((r.k, r.v, r.arr) for r in twice.collect()) == [("a", "y", 2), ("b", None, 3)]
    assert {r.last_synced_at for r in twice.collect()} == {later}


def test_first_per_key_and_positions(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randrange(1000), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, x int, i int")
    firsts = first_per_key(df, ["g"], [F.col("x").desc(), F.col("i")]).collect()
    want = {}
    for g, x, i in rows:
        if g not in want or (-x, i) < (-want[g][0], want[g][1]):
            want[g] = (x, i)
    assert {r.g: (r.x, r.i) for r in firsts} == want

    pos = with_position(df, [F.col("x"), F.col("i")], "pos", partitions=4).collect()
    order = sorted(rows, key=lambda r: (r[1], r[2]))
    assert sorted((r.pos, r.i) for r in pos) == [(n + 1, r[2]) for n, r in enumerate(order)]

    ranked = rank_within(df.where(F.col("g").isNotNull()), "g", [F.col("x").desc(), F.col("i")]).collect()
    for g in ("a", "b", "c"):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert sorted((r.rank, r.i) for r in ranked if r.g == g) == [(n + 1, r[2]) for n, r in enumerate(mine)]


def test_insert_if_absent_and_cascade(spark):
    target = spark.createDataFrame([(1, "keep"), (2, "keep")], "id int, v string")
    rows = spark.createDataFrame([(2, "new"), (3, "new"), (3, "dup")], "id int, v string")
    merged = sorted(tuple(r) for r in insert_if_absent(target, rows, ["id"]).collect())
    assert [m[0] for m in merged] == [1, 2, 3] and merged[1] == (2, "keep")

    groups = spark.createDataFrame([(10,), (11,), (12,)], "id int")
    members = spark.createDataFrame([(1, 10), (2, 11), (3, 11), (4, 12), (5, None)], "id int, group_id int")
    kept_groups, kept_members = cascade_delete(groups, members, spark.createDataFrame([(11,)], "id int"),
                                               "id", "group_id")
    assert sorted(r.id for r in kept_groups.collect()) == [10, 12]
    assert sorted(r.id for r in kept_members.collect()) == [1, 4, 5]
