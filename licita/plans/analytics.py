"""Tags, search, labels, company groups, constraint checks and reports over the contracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.operators import analytics, companies, quality, tagging
from licita.operators.contracts import KEY
from licita.plans.contracts import FEEDS, feed_contracts, feed_rows, unified_contracts
from licita.plans.workspace import scratch
from licita.sources.tables import read_table
from licita.sources.warehouse import Warehouse

# ---------------------------------------------------------------------------
# Water tags
# ---------------------------------------------------------------------------


def water_tags(spark: SparkSession, root: str) -> DataFrame:
    """Automatic water tags: by CPV on the Spanish platform, by keyword on Catalan records."""
    by_cpv = tagging.tag_by_cpv(feed_contracts(spark, root, "place_entries"))
    by_word = tagging.tag_by_keyword(feed_contracts(spark, root, "gencat_records"))
    return by_cpv.unionByName(by_word)


def tag_water_by_cpv(spark: SparkSession, root: str) -> DataFrame:
    return tagging.tag_by_cpv(feed_contracts(spark, root, "place_entries"))


def tag_water_by_keyword(spark: SparkSession, root: str) -> DataFrame:
    return tagging.tag_by_keyword(feed_contracts(spark, root, "gencat_records"))


def merge_tags_into(spark: SparkSession, root: str, existing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the automatic water tags into an existing tag table and write the result."""
    merged = tagging.merge_tags(existing, water_tags(spark, root))
    stamped = merged.withColumn("tagged_at", F.lit(None).cast("timestamp_ntz"))
    return warehouse.write("contracts_tags", stamped).select(*tagging.TAG_COLUMNS)


def spanish_contracts(spark: SparkSession, root: str) -> DataFrame:
    return feed_contracts(spark, root, "place_entries").unionByName(feed_contracts(spark, root, "gencat_records"))


def water_concession_candidates(spark: SparkSession, root: str) -> DataFrame:
    found = tagging.water_concessions(spanish_contracts(spark, root))
    return found.select(*KEY, "contract_title", "awardee")


def water_tagged_value_by_country(spark: SparkSession, root: str) -> DataFrame:
    return analytics.value_by_country(tagging.tagged_water(spanish_contracts(spark, root)))


# ---------------------------------------------------------------------------
# Search, labels and reports over the unified contracts
# ---------------------------------------------------------------------------


def search_contracts(spark: SparkSession, root: str, terms: Sequence[str] = ("agua",),
                     cpvs: Sequence[str] = ("65111000",)) -> DataFrame:
    return tagging.search(unified_contracts(spark, root), terms, cpvs)


def label_contract_codes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.label_codes(unified_contracts(spark, root), read_table(spark, root, "cpv_labels"))


def label_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The contracts of all feeds with labels for status, nature, procedure, authority and notice type."""
    return analytics.label_contracts(unified_contracts(spark, root))


def authority_award_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.authority_award_totals(unified_contracts(spark, root))


def authority_competition(spark: SparkSession, root: str) -> DataFrame:
    return analytics.authority_competition(unified_contracts(spark, root))


def propose_company_links(spark: SparkSession, root: str) -> DataFrame:
    return companies.propose_links(unified_contracts(spark, root), read_table(spark, root, "firms"))


def awards_by_source_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.awards_by_source_month(unified_contracts(spark, root))


def _company_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "firms"), read_table(spark, root, "group_members"),
            read_table(spark, root, "firm_groups"))


def group_award_value(spark: SparkSession, root: str) -> DataFrame:
    firms, members, groups = _company_tables(spark, root)
    return companies.group_award_value(unified_contracts(spark, root), firms, members, groups)


def group_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    firms, members, groups = _company_tables(spark, root)
    return companies.group_share_by_country(unified_contracts(spark, root), firms, members, groups)


# Reference statement (DuckDB dialect) of the equal shares of joint-venture parties.
VENTURE_SHARES_SQL = r"""
WITH ventures AS (
    SELECT id, string_split(CASE WHEN starts_with(name, 'UTE ') THEN substr(name, 5) ELSE name END, ' - ') AS parties
    FROM firms
    WHERE strpos(name, ' - ') > 0
)
SELECT id AS firm_id, CAST(pos AS INTEGER) AS pos, trim(party) AS party,
       CAST(round(100.0 / len(parties), 2) AS DECIMAL(5, 2)) AS share
FROM ventures, unnest(parties) WITH ORDINALITY AS t(party, pos)
"""

def venture_shares(spark: SparkSession, root: str) -> DataFrame:
    return companies.venture_shares(read_table(spark, root, "firms"))


def delete_companies(spark: SparkSession, root: str, removed_groups: DataFrame, removed_firms: DataFrame,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Remove the given groups and firms with their memberships; write the three tables.

    Returns the remaining memberships.
    """
    firms, members, groups = _company_tables(spark, root)
    kept_firms, kept_groups, kept_members = companies.cascade_delete(
        firms, groups, members, removed_groups, removed_firms)
    wh = warehouse or Warehouse(spark, scratch(spark, "companies"))
    wh.write("companies", kept_firms)
    wh.write("companies_groups", kept_groups)
    return wh.write("companies_groups_memberships", kept_members.withColumn(
        "percentage", F.col("percentage").cast("decimal(5,2)")))


# ---------------------------------------------------------------------------
# Constraint checks
# ---------------------------------------------------------------------------


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_dimensions(read_table(spark, root, "localities"), read_table(spark, root, "firms"),
                                    read_table(spark, root, "firm_groups"), read_table(spark, root, "group_members"))


def check_contract_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations over the five feeds' normalised rows before keys are deduplicated."""
    rows = None
    for table in FEEDS:
        r = feed_rows(spark, root, table).select(*KEY, "reference_number")
        rows = r if rows is None else rows.unionByName(r)
    return quality.check_contracts(rows)
