"""Keyed merges over current-state tables: upsert, insert-if-absent, cascading delete.

Each merge is a pure function from the current table and a batch to the new
table.  Writing the result as a new version is left to ``sources.warehouse``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.operators.common import first_per_key
from licita.operators.contracts import ARRIVAL, CONTRACT_COLUMNS, KEY


def latest_per_key(batch: DataFrame, keys: Sequence[str] = KEY, order_col: str = ARRIVAL) -> DataFrame:
    """One row per key: the greatest ``order_col`` (later arrival) wins."""
    return first_per_key(batch, list(keys), [F.col(order_col).desc()])


def upsert(target: DataFrame, batch: DataFrame, synced_at: datetime | str,
           keys: Sequence[str] = KEY, order_col: str = ARRIVAL,
           columns: Sequence[str] = tuple(CONTRACT_COLUMNS)) -> DataFrame:
    """Insert new keys; on a match the winning row replaces every column, nulls included.

    Batch rows are stamped with ``synced_at``; per key the batch's latest row
    (greatest ``order_col``) is its candidate.  When the target carries
    ``order_col`` too (the warehouse stores it beside each row), a batch row
    replaces the target row only if it is not older, so batches can arrive in
    any order, or twice, and the result is that of one load of everything; a
    re-delivered row wins its tie and changes only the sync time.  A target
    without ``order_col`` always yields to the batch.  Nothing is deleted.

    Target and batch are unioned and one ``row_number() = 1`` per key picks
    the winner: one shuffle on the key, with a partial per-key limit before
    it, so a hot key moves one row per map task.
    """
    stamp = F.lit(synced_at).cast("timestamp_ntz") if not isinstance(synced_at, datetime) \
        else F.lit(synced_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    fresh = batch.withColumn("last_synced_at", stamp)
    cols = [c for c in columns if c != order_col] + [order_col]
    ordered = order_col in target.columns
    old = target.select(*cols) if ordered else \
        target.select(*[c for c in cols if c != order_col]).withColumn(order_col, F.lit(None).cast(
            fresh.schema[order_col].dataType))
    both = (old.withColumn("_from_batch", F.lit(0))
            .unionByName(fresh.select(*cols).withColumn("_from_batch", F.lit(1))))
    order = [F.col(order_col).desc_nulls_last(), F.col("_from_batch").desc()] if ordered \
        else [F.col("_from_batch").desc(), F.col(order_col).desc_nulls_last()]
    return first_per_key(both, list(keys), order).drop("_from_batch")


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Existing rows win; new rows are added once per key."""
    new = rows.dropDuplicates(list(keys)).join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def cascade_delete(parent: DataFrame, child: DataFrame, removed: DataFrame,
                   parent_key: str, child_fk: str) -> tuple[DataFrame, DataFrame]:
    """Remove ``removed`` keys from the parent and every child row that refers to them."""
    gone = removed.select(F.col(parent_key).alias("_gone")).distinct()
    kept_parent = parent.join(gone, parent[parent_key] == gone["_gone"], "left_anti")
    kept_child = child.join(gone, child[child_fk] == gone["_gone"], "left_anti")
    return kept_parent, kept_child
