"""Constraint checks: rows that break a key, uniqueness, not-null, length or foreign-key rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita import rules
from licita.operators.contracts import KEY, MAX_LENGTHS

VIOLATION_SCHEMA = "table_name string, rule string, id bigint"


def _violations(df: DataFrame, table: str, rule: str, cond) -> DataFrame:
    return df.where(cond).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                 F.col("id").cast("bigint").alias("id"))


def _duplicates(df: DataFrame, table: str, rule: str, cols: Sequence[str]) -> DataFrame:
    """Rows whose (non-null) value of ``cols`` occurs more than once."""
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    dup = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return _violations(present.join(dup, list(cols), "left_semi"), table, rule, F.lit(True))


def check_dimensions(localities: DataFrame, firms: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """One row per violating row and rule over the dimension tables; a valid set gives none."""
    parts = []
    for name, df in (("localities", localities), ("firms", firms), ("firm_groups", groups),
                     ("group_members", members)):
        parts.append(_violations(df, name, "null id", F.col("id").isNull()))
        parts.append(_duplicates(df, name, "duplicate id", ["id"]))
    for name, df in (("firms", firms), ("firm_groups", groups)):
        parts.append(_violations(df, name, "null name", F.col("name").isNull()))
        parts.append(_duplicates(df, name, "duplicate name", ["name"]))
    parts.append(_violations(localities, "localities", "null name or country",
                             F.col("name").isNull() | F.col("country").isNull()))
    parts.append(_duplicates(localities, "localities", "duplicate locality",
                             ["name", "country", "municipality_code"]))
    parts.append(_violations(members.join(firms.select(F.col("id").alias("company_id")), "company_id", "left_anti"),
                             "group_members", "unknown company", F.lit(True)))
    parts.append(_violations(members.join(groups.select(F.col("id").alias("group_id")), "group_id", "left_anti"),
                             "group_members", "unknown group", F.lit(True)))
    parts.append(_violations(members, "group_members", "percentage out of range",
                             (F.col("percentage") < 0) | (F.col("percentage") > 100)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_contracts(rows: DataFrame, sources: Sequence[str] = rules.CONTRACT_SOURCES) -> DataFrame:
    """Key, not-null, length and source-code violations of contracts rows (before deduplication)."""
    k = [F.col(c) for c in KEY]
    dup = (rows.where(k[0].isNotNull() & k[1].isNotNull() & k[2].isNotNull())
           .groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
           .select(F.lit("duplicate key").alias("rule"), *KEY))
    too_long = F.lit(False)
    for c, n in MAX_LENGTHS.items():
        too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
    singles = rows.select(
        F.array_compact(F.array(
            F.when(k[0].isNull() | k[1].isNull() | k[2].isNull(), F.lit("null key")),
            F.when(too_long, F.lit("too long")),
            F.when(~F.coalesce(k[0].isin(*sources), F.lit(False)), F.lit("unknown source")),
        )).alias("rules"), *KEY)
    # explode_outer plus a filter on the generated column keeps the check from
    # being pushed into the feeds' projections.
    flagged = (singles.select(F.explode_outer("rules").alias("rule"), *KEY)
               .where(F.col("rule").isNotNull()))
    return dup.unionByName(flagged).distinct()
