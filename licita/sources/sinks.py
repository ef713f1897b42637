"""Writers: the award-list CSV, JSON lines for bulk loads, and export to a relational database."""

from __future__ import annotations

import glob
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.operators.contracts import CONTRACTS_DDL
from licita.sources.warehouse import complete_versions

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A null is written as an empty field and an empty string as '""', so both come
# back as they were; reading takes no cell text as a null marker (NUL never occurs).
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}

AWARDS_CSV_SCHEMA = (
    "notice_id string, country string, buyer string, awardees string, title string, primary_cpv string, "
    "all_cpvs string, category string, category_label string, original_value decimal(18,2), "
    "original_currency string, value_eur decimal(18,2)"
)


def write_awards_csv(ranked: DataFrame, out_dir: str, order_by: str, columns: Sequence[str]) -> str:
    """Write ``columns`` of ``ranked`` in ``order_by`` order as one CSV file with a header.

    One file means one writing task; the award list is a report (one row per
    water award notice), not a fact table.  The rows reach that task through a
    shuffle, so everything before the write (assessment, ranking) keeps its
    parallelism; a ``coalesce(1)`` would run all of it in the one task.  Values
    keep their leading and trailing spaces, and quotes inside values are
    doubled.  Returns the file's path.
    """
    (ranked.repartition(1).sortWithinPartitions(order_by).select(*columns)
     .write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(out_dir))
    if "://" in out_dir:
        return out_dir
    parts = sorted(glob.glob(os.path.join(out_dir, "part-*.csv")))
    return parts[0] if parts else out_dir


def read_awards_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(AWARDS_CSV_SCHEMA).options(**CSV_READ_OPTIONS).option("multiLine", "true")
            .csv(path))


# Times as stored, without a zone; a null column has no member.
JSON_OPTIONS = {"dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss", "encoding": "UTF-8"}


def export_json(contracts: DataFrame, location: str) -> str:
    """Write contracts as line-delimited JSON files, one object per contract; returns their folder.

    Each export is a new numbered folder in ``location`` and holds every contract once, so a
    bulk load of the returned folder replaces what an earlier one loaded.  A stopped export
    leaves the last complete one as it was.
    """
    version = (complete_versions(contracts.sparkSession, location) or [0])[-1] + 1
    path = os.path.join(location, f"version={version}")
    contracts.write.mode("errorifexists").options(**JSON_OPTIONS, ignoreNullFields="true").json(path)
    return path


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    """The contracts of an export; one without product codes has an empty list."""
    rows = spark.read.schema(CONTRACTS_DDL).options(**JSON_OPTIONS).json(path)
    return rows.withColumn("cpv_codes", F.coalesce("cpv_codes", F.array().cast("array<string>")))


def to_jdbc_rows(contracts: DataFrame) -> DataFrame:
    """Contracts rows in a shape every JDBC dialect accepts: the CPV array as ';'-joined text."""
    return contracts.withColumn("cpv_codes", F.array_join("cpv_codes", ";"))


def export_table(df: DataFrame, url: str, table: str, mode: str = "append",
                 options: dict | None = None, partitions: int | None = None) -> None:
    """Bulk load rows into a relational table over JDBC, each task writing its own batches.

    ``partitions`` caps the number of concurrent connections the database sees.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (options or {"batchsize": "10000"}).items():
        writer = writer.option(k, v)
    writer.save()
