"""Company groups: award value weighted by ownership, joint-venture shares, cascading deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita.functions.text import blank_to_null, strip_ws
from licita.operators.contracts import KEY

SUM_TYPE = "decimal(38,2)"


def group_awards(contracts: DataFrame, firms: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Each valued contract with every group that owns its awardee and the weighted value.

    The awardee joins firms on the exact name; a null share counts as 100%.
    Adaptive execution picks the join of each dimension from its measured size.
    """
    valued = contracts.where(F.col("award_value").isNotNull()).select(*KEY, "country", "awardee", "award_value")
    f = firms.select(F.col("id").alias("company_id"), F.col("name").alias("awardee"))
    m = members.select("company_id", "group_id", "percentage")
    g = groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    return (valued.join(f, "awardee").join(m, "company_id").join(g, "group_id")
            .withColumn("weighted", F.col("award_value") * F.coalesce("percentage", F.lit(100)) / 100))


def group_award_value(contracts: DataFrame, firms: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Per group: distinct contracts and the weighted award value, rounded half up at the end."""
    rows = group_awards(contracts, firms, members, groups)
    return rows.groupBy("group_id", "group_name").agg(
        F.count_distinct(*[F.col(k) for k in KEY]).alias("contracts"),
        F.round(F.sum("weighted"), 2).cast(SUM_TYPE).alias("weighted_value"))


def group_share_by_country(contracts: DataFrame, firms: DataFrame, members: DataFrame,
                           groups: DataFrame) -> DataFrame:
    """Each group's weighted award value per country and its share of the country's awarded value."""
    weighted = (group_awards(contracts, firms, members, groups)
                .groupBy("country", "group_id").agg(F.round(F.sum("weighted"), 2).cast(SUM_TYPE)
                                                    .alias("weighted_value")))
    country = (contracts.where(F.col("award_value").isNotNull())
               .groupBy("country").agg(F.sum("award_value").alias("country_value")))
    share = F.when(F.col("country_value") != 0,
                   F.col("weighted_value").cast("double") / F.col("country_value").cast("double") * 100)
    return (weighted.join(country, "country", "left")
            .select("country", "group_id", "weighted_value", share.alias("share_pct")))


def normal_name(name: Column) -> Column:
    """A name as it is compared: trimmed, lower case, one space for every run of white space."""
    return F.regexp_replace(F.lower(strip_ws(name)), r"(?U)[\s\x1c-\x1f]+", " ")


def propose_links(contracts: DataFrame, firms: DataFrame) -> DataFrame:
    """Awardees that are no firm's exact name, with their contracts and value and the firm whose
    name is the same once both are in normal form (the lowest id of several; null if none)."""
    totals = (contracts.withColumn("awardee", blank_to_null("awardee", extra=())).where("awardee IS NOT NULL").groupBy("awardee")
              .agg(F.count(F.lit(1)).alias("contracts"), F.sum("award_value").cast(SUM_TYPE).alias("award_total")))
    unknown = totals.join(firms.select(F.col("name").alias("awardee")), "awardee", "left_anti")
    known = firms.groupBy(normal_name(F.col("name")).alias("normal")).agg(F.min("id").alias("firm_id"))
    return (unknown.withColumn("normal", normal_name(F.col("awardee"))).join(known, "normal", "left")
            .select("awardee", "contracts", "award_total", "firm_id"))


def venture_shares(firms: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Equal shares of the parties of joint-venture firms named 'UTE A - B - C'.

    ``overrides`` (firm_id, pos, share) replaces computed shares where given.
    """
    ventures = firms.where(F.col("name").contains(" - "))
    body = F.regexp_replace(F.col("name"), r"^UTE ", "")
    parts = F.transform(F.split(body, " - "), lambda p: F.trim(p))
    out = (ventures.select(F.col("id").alias("firm_id"), F.posexplode(parts).alias("pos0", "party"),
                           F.size(parts).alias("n"))
           .select("firm_id", (F.col("pos0") + 1).alias("pos"), "party",
                   F.round(F.lit(100).cast("decimal(10,4)") / F.col("n"), 2).cast("decimal(5,2)").alias("share")))
    if overrides is not None:
        o = overrides.select("firm_id", "pos", F.col("share").cast("decimal(5,2)").alias("_share"))
        out = (out.join(o, ["firm_id", "pos"], "left")
               .withColumn("share", F.coalesce("_share", "share")).drop("_share"))
    return out


def cascade_delete(firms: DataFrame, groups: DataFrame, members: DataFrame,
                   removed_groups: DataFrame, removed_firms: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove groups and firms and every membership that refers to a removed one."""
    rg = removed_groups.select(F.col("id").alias("group_id")).distinct()
    rf = removed_firms.select(F.col("id").alias("company_id")).distinct()
    kept_groups = groups.join(rg.withColumnRenamed("group_id", "id"), "id", "left_anti")
    kept_firms = firms.join(rf.withColumnRenamed("company_id", "id"), "id", "left_anti")
    kept_members = members.join(rg, "group_id", "left_anti").join(rf, "company_id", "left_anti")
    return kept_firms, kept_groups, kept_members.select(*members.columns)
