"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A batch is reduced to
one row per digest, compared with the index by a sort-merge anti-join, and its new
digests are appended; the index is never rewritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of white space count as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


def open_index(spark: SparkSession, path: str, buckets: int = 64) -> str:
    """Name of the index table in ``path``, which is created where it does not exist.

    ``buckets`` should grow with the collection (about 100 million digests each) and
    must stay the same for one index.
    """
    name = "text_digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return name


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``keep_id`` is the document that stays for the text: the one that the index already
    holds, else the smallest id of this batch.  ``group_size`` counts the batch's rows with
    the text, ``kept`` says whether the row is the one that stays, ``text_sha256`` is the
    digest in hex.  Repeating a batch changes neither the index nor the answer.  Rows that
    repeat an id with its text share its answer; rows without an id are counted but never
    kept while another row has the text, and a text with no other rows keeps them.
    """
    spark = docs.sparkSession
    rows = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    groups = stored(rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")),
                    "digest-groups")
    buckets = int(next(r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {index}").collect()
                       if r["col_name"] == "Num Buckets"))
    new = groups.hint("merge").join(spark.table(index), "digest", "left_anti")
    new.select("digest", F.col("first_id").alias("keep_id")).repartition(buckets, "digest").write.insertInto(index)
    # Stored once more so that rows and answers are both dealt out anew for the join below,
    # where a text that very many rows share can then be split over tasks.
    answers = stored(groups.hint("merge").join(spark.table(index), "digest")
                     .select("digest", "keep_id", "group_size"), "digest-answers")
    return rows.join(answers, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, index: str) -> DataFrame:
    """``docs`` with all its columns, without the rows whose text another document keeps."""
    dropped = deduplicate(docs, index).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
