"""The warehouse: typed tables as versioned Parquet folders, and seeded code lists.

Plain Parquet has no transactional MERGE, and a job must not overwrite what
it reads.  Each table (and, for ``contracts``, each source) is therefore
written as a new numbered version folder; readers take the newest version
that finished (has ``_SUCCESS``).  A single writer per table is assumed.

Contracts are also dealt to buckets by their id.  A version of a source holds
only the buckets that its sync touched, and readers take the newest of each,
so folding a small batch into a large table rewrites little of it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from licita import rules
from licita.operators.contracts import CONTRACTS_DDL

TABLE_SCHEMAS = {
    "contracts": CONTRACTS_DDL,
    "contracts_tags": ("source string, source_id string, lot_number string, tag string, "
                       "auto_tagged boolean, manually_set boolean, tagged_at timestamp_ntz"),
    "companies": "id bigint, name string, notes string",
    "companies_groups": "id bigint, name string, description string, sector string",
    "companies_groups_memberships": ("id bigint, company_id bigint, group_id bigint, "
                                     "percentage decimal(5,2), notes string"),
    "localities": ("id bigint, name string, country string, nuts_code string, municipality_code string, "
                   "population int, latitude decimal(10,7), longitude decimal(10,7)"),
    "assets": ("id bigint, locality_id bigint, asset_type string, name string, owner string, "
               "owner_link string, ca string, ca_link string, latitude decimal(10,7), "
               "longitude decimal(10,7), notes string, metadata string"),
    "assets_operators": ("id bigint, asset_id bigint, operator string, management_type string, "
                         "contract_type string, start_date date, end_date date, tender_link string, notes string"),
    "ref_source": "code string, label string",
    "ref_contract_nature": "code string, label string",
    "ref_status": "code string, label string",
    "ref_procedure_type": "code string, label string",
    "ref_authority_type": "code string, label string",
    "ref_notice_type": "code string, label string",
    "ref_country": "code string, label string",
    "ref_currency": "code string, label string",
    "ref_tags": "code string, label string, description string",
    "ref_asset_types": "code string, label string",
    "ref_cpv_codes": "code string, description string",
    "rejects": "feed string, reject_reason string, record string",
    "sync_outcomes": "feed string, outcome string, records bigint",
}

# Tables stored as one versioned folder per value of their partition column.
PARTITIONED = {"contracts": "source", "rejects": "feed", "sync_outcomes": "feed"}

SEEDS = {
    "ref_source": list(rules.SOURCES.items()),
    "ref_contract_nature": list(rules.CONTRACT_NATURES.items()),
    "ref_status": list(rules.STATUSES.items()),
    "ref_procedure_type": list(rules.PROCEDURE_TYPES.items()),
    "ref_authority_type": list(rules.AUTHORITY_TYPES.items()),
    "ref_notice_type": list(rules.NOTICE_TYPES.items()),
    "ref_country": list(rules.COUNTRIES.items()),
    "ref_currency": list(rules.CURRENCIES.items()),
    "ref_tags": [(k, v[0], v[1]) for k, v in rules.TAGS.items()],
    "ref_asset_types": list(rules.ASSET_TYPES.items()),
}

# Buckets of each source's contracts; a warehouse keeps the number it was begun with.
BUCKETS = 8


def bucket_of() -> Column:
    return F.pmod(F.xxhash64("source_id"), F.lit(BUCKETS)).cast("int")


_VERSION = re.compile(r"^version=(\d+)$")


def complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the ``version=N`` folders in ``folder`` that were written to the end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        m = _VERSION.match(st.getPath().getName())
        if m and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


class Warehouse:
    """Versioned Parquet tables under one root folder (a shared file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # -- layout -----------------------------------------------------------
    def _dir(self, table: str, part: str | None = None) -> str:
        base = os.path.join(self.root, table)
        return os.path.join(base, f"{PARTITIONED[table]}={part}") if part else base

    def _versions(self, folder: str) -> list[int]:
        return complete_versions(self.spark, folder)

    def _values(self, folder: str, column: str) -> list[str]:
        """Values of a partition column that have a folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(path)]
        return sorted(name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}="))

    def _parts(self, table: str) -> list[str]:
        return self._values(self._dir(table), PARTITIONED[table])

    def newest_buckets(self, source: str) -> dict[int, str]:
        """The folder that holds the newest version of each bucket of a source's contracts."""
        folder, newest = self._dir("contracts", source), {}
        for version in self._versions(folder):
            path = os.path.join(folder, f"version={version}")
            newest |= {int(b): os.path.join(path, f"bucket={b}") for b in self._values(path, "bucket")}
        return newest

    # -- reading ----------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """The newest complete version of a table.

        A table never written reads as its seed rows (code lists) or empty, so
        a job needs no ``create`` before it reads or merges; ``create`` only
        makes the folders exist for other readers.
        """
        schema = TABLE_SCHEMAS[table]
        if table in PARTITIONED:
            pcol = PARTITIONED[table]
            names = [c.split(" ")[0] for c in schema.split(", ")]
            no_source = ", ".join(p for p in schema.split(", ") if not p.startswith(pcol + " "))
            parts = []
            for part in self._parts(table):
                if table == "contracts":
                    paths = list(self.newest_buckets(part).values())
                else:
                    paths = [os.path.join(self._dir(table, part), f"version={v}") for v in self._versions(self._dir(table, part))[-1:]]
                if paths:
                    parts.append(self.spark.read.schema(no_source).parquet(*paths)
                                 .withColumn(pcol, F.lit(part)).select(*names))
            if not parts:
                return self.spark.createDataFrame([], schema)
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out
        vs = self._versions(self._dir(table))
        if not vs:
            return self.spark.createDataFrame(SEEDS.get(table, []), schema)
        return self.spark.read.schema(schema).parquet(os.path.join(self._dir(table), f"version={vs[-1]}"))

    def read_with(self, table: str, *extra: str) -> DataFrame:
        """The newest version of an unpartitioned table with stored columns beyond its
        declared ones (such as a merge-order column); null where an older file lacks them."""
        base = self.read(table)
        vs = self._versions(self._dir(table))
        if not vs:
            return base.select("*", *[F.lit(None).alias(c) for c in extra])
        path = os.path.join(self._dir(table), f"version={vs[-1]}")
        stored = self.spark.read.parquet(path)
        return stored.select(*base.columns, *[F.col(c) if c in stored.columns else F.lit(None).alias(c)
                                               for c in extra])

    def read_source(self, source: str) -> DataFrame:
        """The newest version of one source's contracts."""
        return self.read("contracts").where(F.col("source") == source)

    def read_buckets(self, source: str, buckets: Iterable[int]) -> DataFrame:
        """Some buckets of a source's contracts, with the stored merge-order column that the
        table's readers never see."""
        newest = self.newest_buckets(source)
        paths = [newest[b] for b in buckets if b in newest]
        if not paths:
            return self.spark.createDataFrame([], TABLE_SCHEMAS["contracts"])
        return self.spark.read.parquet(*paths).withColumn("source", F.lit(source))

    def add_missing(self, table: str, part: str, df: DataFrame) -> DataFrame:
        """A new version of one partition with those of ``df``'s rows that it lacks; a row that
        ``df`` holds several times is kept as often.  Adding the same rows again changes nothing."""
        current = self.read(table).where(F.col(PARTITIONED[table]) == part)
        return self.append_part(table, part, df.select(*current.columns).exceptAll(current))

    def append_part(self, table: str, part: str, df: DataFrame) -> DataFrame:
        """A new version of one partition holding its current rows plus ``df``'s."""
        current = self.read(table).where(F.col(PARTITIONED[table]) == part)
        return self.write_part(table, part, current.unionByName(df.select(*current.columns)))

    # -- writing ----------------------------------------------------------
    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a new version of a table and return it read back."""
        folder = self._dir(table)
        version = (self._versions(folder) or [0])[-1] + 1
        df.write.mode("errorifexists").parquet(os.path.join(folder, f"version={version}"))
        return self.read(table)

    def write_part(self, table: str, part: str, df: DataFrame) -> DataFrame:
        """Write a new version of one partition of a partitioned table; other parts are untouched."""
        folder = self._dir(table, part)
        version = (self._versions(folder) or [0])[-1] + 1
        df.drop(PARTITIONED[table]).write.mode("errorifexists").parquet(os.path.join(folder, f"version={version}"))
        return self.read(table).where(F.col(PARTITIONED[table]) == part)

    def write_source(self, df: DataFrame, source: str) -> DataFrame:
        """Write a new version of those buckets of a source's contracts that ``df`` has rows of.

        Other buckets and sources keep their files, so ``df`` must hold its buckets whole.
        A large bucket is written by several tasks.
        """
        folder = self._dir("contracts", source)
        version = (self._versions(folder) or [0])[-1] + 1
        (df.drop("source").withColumn("bucket", bucket_of()).hint("rebalance", F.col("bucket")).write.partitionBy("bucket")
         .mode("errorifexists").parquet(os.path.join(folder, f"version={version}")))
        return self.read_source(source)

    def create(self, threads: int = 8) -> dict[str, DataFrame]:
        """Create every table empty, then seed the code lists (existing tables are kept).

        The tables are independent small writes, so they are submitted from a
        few driver threads at once and Spark runs the jobs side by side.
        """
        missing = [t for t in TABLE_SCHEMAS if t not in PARTITIONED and not self._versions(self._dir(t))]

        def make(table: str) -> None:
            rows = self.spark.createDataFrame(SEEDS.get(table, []), TABLE_SCHEMAS[table])
            rows.coalesce(1).write.mode("errorifexists").parquet(os.path.join(self._dir(table), "version=1"))

        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            list(pool.map(make, missing))
        return {table: self.read(table) for table in TABLE_SCHEMAS}

    def seed(self, table: str, rows: DataFrame, key: str = "code") -> DataFrame:
        """Add ``rows`` to a code list, keeping every existing row (existing codes win)."""
        current = self.read(table)
        new = rows.select(*current.columns).dropDuplicates([key]).join(current.select(key), key, "left_anti")
        return self.write(table, current.unionByName(new))

    def summary(self) -> DataFrame:
        """One row per table: its name, column count and row count."""
        parts = [self.read(t).groupBy().agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(t).alias("table_name"), F.lit(len(s.split(", "))).alias("columns"), "rows")
                 for t, s in TABLE_SCHEMAS.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def register_source(self, code: str) -> DataFrame:
        """Add a source code to ``ref_source`` if absent (existing rows win)."""
        current = self.read("ref_source")
        if current.where(F.col("code") == code).limit(1).count():
            return current
        label = rules.SOURCES.get(code, code)
        new = self.spark.createDataFrame([(code, label)], TABLE_SCHEMAS["ref_source"])
        return self.write("ref_source", current.unionByName(new))
