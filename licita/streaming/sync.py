"""Fold newly landed feed files into the contracts table, batch by batch.

Each feed's landing folder is read as a file stream with the feed's
declared schema.  Every micro-batch is normalised and merged into the
warehouse with the order-aware upsert, which stores each row's merge order
beside it: batches may arrive in any order or twice and the table still
equals one load of everything, so a batch replayed after a crash (before its
checkpoint commit) changes only the sync time.  There is no watermark: an
award may land at any time after its announcement, and the merge state is
the table itself, not the stream's state store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from licita.operators.contracts import missing_key_reason
from licita.plans.contracts import DEFAULT_CLOCK, FEEDS, merge_batch
from licita.sources.tables import SCHEMAS
from licita.sources.warehouse import Warehouse


def fixed_clock(at: datetime = DEFAULT_CLOCK) -> Callable[[], datetime]:
    return lambda: at


def _merge_batch_fn(table: str, warehouse: Warehouse, clock: Callable[[], datetime]):
    feed = FEEDS[table]

    def merge(batch: DataFrame, batch_id: int) -> None:
        reason = missing_key_reason([(c, F.col(c)) for c in feed.required])
        rejects = (batch.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())
                   .select(F.lit(table).alias("feed"), "reject_reason",
                           F.to_json(F.struct(*[F.col(c) for c in batch.columns])).alias("record")))
        known = warehouse.read("rejects")  # a batch that is delivered again adds none of its rejects twice
        warehouse.append_part("rejects", table, rejects.join(known, ["feed", "reject_reason", "record"], "left_anti"))
        merge_batch(warehouse, feed.source, feed.to_contracts(batch), clock())

    return merge


def start_feed_stream(spark: SparkSession, table: str, landing: str, warehouse: Warehouse, checkpoint: str,
                      clock: Callable[[], datetime] = fixed_clock(), files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream of one feed's landing folder into the warehouse.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query keeps running.  Progress lives in ``checkpoint``, so a
    restarted query resumes after the last committed batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing).writeStream
              .foreachBatch(_merge_batch_fn(table, warehouse, clock))
              .option("checkpointLocation", checkpoint)
              .queryName(f"sync_{table}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_feed_stream(spark: SparkSession, table: str, landing: str, warehouse: Warehouse, checkpoint: str,
                    clock: Callable[[], datetime] = fixed_clock(), files_per_batch: int | None = None) -> DataFrame:
    """Process everything landed so far and return the feed's source rows of the table."""
    q = start_feed_stream(spark, table, landing, warehouse, checkpoint, clock, files_per_batch)
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(str(q.exception()))
    return warehouse.read_source(FEEDS[table].source)


def run_feed_streams(spark: SparkSession, landings: dict[str, str], warehouse: Warehouse, checkpoint_root: str,
                     clock: Callable[[], datetime] = fixed_clock(), files_per_batch: int | None = None,
                     tables: Iterable[str] | None = None) -> DataFrame:
    """Run every feed's stream (one per landing folder) and return the whole contracts table."""
    for table in (tables or landings):
        run_feed_stream(spark, table, landings[table], warehouse, f"{checkpoint_root}/{table}", clock,
                        files_per_batch)
    return warehouse.read("contracts")
