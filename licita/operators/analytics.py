"""Reports over the unified contracts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita import rules
from licita.functions.text import blank_to_null, lookup, strip_ws
from licita.operators.common import rank_within
from licita.operators.contracts import KEY

SUM_TYPE = "decimal(38,2)"
AWARDED = ("awarded", "formalized")


def authority_award_totals(contracts: DataFrame) -> DataFrame:
    """Awarded contracts and value per source and contracting authority, ranked within the source."""
    per = (contracts.where(F.col("status").isin(*AWARDED))
           .groupBy("source", strip_ws("contracting_authority").alias("authority"))
           .agg(F.count(F.lit(1)).alias("contracts"), F.sum("award_value").cast(SUM_TYPE).alias("award_total")))
    return rank_within(per, "source", [F.col("award_total").desc_nulls_last(), F.col("authority").asc_nulls_first()]) \
        .select("source", "authority", "contracts", "award_total", "rank")


def awards_by_source_month(contracts: DataFrame) -> DataFrame:
    """Contracts and award value per source and month of award (else of publication)."""
    month = F.trunc(F.coalesce(F.col("date_awarded"), F.col("date_published").cast("date")), "month")
    return (contracts.groupBy("source", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("contracts"), F.sum("award_value").cast(SUM_TYPE).alias("award_total")))


def value_by_country(contracts: DataFrame) -> DataFrame:
    """Contracts and their value per country and award year."""
    year = F.year(F.coalesce(F.col("date_awarded"), F.col("date_published").cast("date")))
    return (contracts.groupBy("country", year.alias("year"))
            .agg(F.count(F.lit(1)).alias("contracts"), F.sum("award_value").cast(SUM_TYPE).alias("award_total")))


def authority_competition(contracts: DataFrame) -> DataFrame:
    """Per source and contracting authority how often there was a single bid, how many suppliers
    won, and what part of the awarded value the largest supplier got.

    Awards are summed per supplier first, so an authority's largest supplier is found among
    sums, and neither a busy authority nor a busy supplier is gathered in one place.
    """
    by = ("source", "authority")
    awards = (contracts.where(F.col("status").isin(*AWARDED)).withColumn("authority", blank_to_null("contracting_authority", extra=()))
              .where("authority IS NOT NULL").withColumn("supplier", blank_to_null("awardee", extra=())))
    per_authority = awards.groupBy(*by).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.try_divide(F.count_if(F.col("num_offers") == 1), F.count_if(F.col("num_offers") >= 1)).alias("single_bid_share"))
    per_supplier = (awards.where("award_value > 0 AND supplier IS NOT NULL").groupBy(*by, "supplier")
                    .agg(F.sum("award_value").cast(SUM_TYPE).alias("total")))
    largest = F.min(F.struct((-F.col("total")).alias("least"), "supplier"))
    suppliers = per_supplier.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), largest.alias("top"), F.sum("total").cast("double").alias("all"))
    return per_authority.join(suppliers, list(by), "left").select(
        *by, "contracts", "single_bid_share", F.coalesce("n", F.lit(0).cast("long")).alias("suppliers"),
        F.col("top.supplier").alias("top_supplier"), (-F.col("top.least").cast("double") / F.col("all")).alias("top_share"))


def label_contracts(contracts: DataFrame) -> DataFrame:
    """Each contract with the readable labels of its coded columns; a null or unlisted code has none."""
    lists = {"status": rules.STATUSES, "contract_nature": rules.CONTRACT_NATURES, "procedure_type": rules.PROCEDURE_TYPES,
             "authority_type": rules.AUTHORITY_TYPES, "notice_type": rules.NOTICE_TYPES}
    names = {"contract_nature": "nature_label", "procedure_type": "procedure_label"}
    return contracts.select(*KEY, "status", *[lookup(labels, code).alias(names.get(code, f"{code}_label"))
                                              for code, labels in lists.items()])


def label_codes(contracts: DataFrame, cpv_labels: DataFrame) -> DataFrame:
    """One row per contract key and CPV position with the code's description (on 8 characters)."""
    exploded = contracts.select(*KEY, F.posexplode("cpv_codes").alias("pos", "code"))
    labels = cpv_labels.select(F.col("code").alias("_code8"), "description")
    return (exploded.join(labels, F.substring("code", 1, 8) == F.col("_code8"), "left")
            .select(*KEY, F.col("pos").cast("int").alias("pos"), "code", "description"))
