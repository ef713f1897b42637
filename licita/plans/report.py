"""Water-market report over the tender-journal search results.

``assess`` deduplicates the notices once and decides, per notice, whether it
is loaded or why it is skipped.  The report, its summaries, the audit and the
CSV export are all projections or aggregations of that one DataFrame, so a
caller that needs several of them persists it once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.operators import market, ted
from licita.sources.sinks import read_awards_csv, write_awards_csv
from licita.plans.workspace import scratch
from licita.sources.tables import read_table


def _notices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ted_notices")


def assess(spark: SparkSession, root: str) -> DataFrame:
    return ted.assess_notices(_notices(spark, root))


def water_market_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded water notice with the twelve report columns."""
    return ted.report_rows(assess(spark, root))


# Reference statements (DuckDB dialect) of the deduplicated notices and of the
# false-positive mark on each notice's first product code.
DEDUPED_TED_NOTICES_SQL = r"""
WITH kept AS (
    SELECT * FROM ted_notices WHERE trim(publication_number) <> ''
), firsts AS (
    SELECT publication_number, arrival, notice_type,
           row_number() OVER (PARTITION BY publication_number ORDER BY arrival) AS rn
    FROM kept
), families AS (
    SELECT publication_number, list_sort(list_distinct(list(query_family))) AS families
    FROM kept GROUP BY publication_number
)
SELECT f.publication_number, f.arrival, f.notice_type, m.families
FROM firsts f JOIN families m USING (publication_number)
WHERE f.rn = 1
"""

TED_FALSE_POSITIVES_SQL = r"""
WITH firsts AS (
    SELECT publication_number, classification_cpv,
           row_number() OVER (PARTITION BY publication_number ORDER BY arrival) AS rn
    FROM ted_notices WHERE trim(publication_number) <> ''
)
SELECT publication_number AS notice_id, classification_cpv[1] AS first_cpv,
       len([p FOR p IN ['45232140', '45232141', '45251250', '09323000', '50721000', '45233', '45234',
                        '45221', '34632', '45213', '45215', '45223', '45112', '45212', '44622', '71321']
            IF starts_with(classification_cpv[1], p)]) > 0 AS false_positive
FROM firsts
WHERE rn = 1 AND len(classification_cpv) > 0
"""


def dedupe_ted_notices(spark: SparkSession, root: str) -> DataFrame:
    return (ted.dedupe_notices(_notices(spark, root), with_families=True)
            .select("publication_number", "arrival", "notice_type", "families"))


def flatten_ted_notices(spark: SparkSession, root: str) -> DataFrame:
    return ted.flatten_notices(ted.dedupe_notices(_notices(spark, root)))


def pick_ted_language(spark: SparkSession, root: str) -> DataFrame:
    first = ted.pick_languages(ted.dedupe_notices(_notices(spark, root)))
    return first.select(F.col("publication_number").alias("notice_id"), "buyer", "winners",
                        F.col("contract_title_text").alias("contract_title"),
                        F.col("lot_title_text").alias("lot_title"))


def resolve_ted_values(spark: SparkSession, root: str) -> DataFrame:
    resolved = ted.resolve_values(ted.dedupe_notices(_notices(spark, root)))
    return (resolved.where(F.col("amount").isNotNull())
            .select(F.col("publication_number").alias("notice_id"), "amount", "currency"))


def convert_ted_to_eur(spark: SparkSession, root: str) -> DataFrame:
    resolved = ted.resolve_values(ted.dedupe_notices(_notices(spark, root)))
    out = resolved.where(F.col("amount").isNotNull()).select(
        F.col("publication_number").alias("notice_id"), "currency", "amount",
        ted.to_eur(F.col("amount"), F.col("currency")).alias("value_eur"))
    return out.where(F.col("value_eur").isNotNull())


def drop_ted_false_positives(spark: SparkSession, root: str) -> DataFrame:
    first = ted.dedupe_notices(_notices(spark, root)).where(F.size("classification_cpv") > 0)
    first_cpv = F.get("classification_cpv", 0)
    return first.select(F.col("publication_number").alias("notice_id"), first_cpv.alias("first_cpv"),
                        ted.is_false_positive(first_cpv).alias("false_positive"))


def classify_water_sector(spark: SparkSession, root: str) -> DataFrame:
    flat = ted.flatten_notices(ted.dedupe_notices(_notices(spark, root)))
    kept = flat.where(~ted.is_false_positive(F.get("cpvs", 0)))
    sector = ted.classify_sector(F.col("cpvs"))
    return (kept.select("notice_id", sector.alias("s"))
            .where(F.col("s").isNotNull())
            .select("notice_id", F.col("s.primary_cpv").alias("primary_cpv"), F.col("s.category").alias("category")))


# Reference statement (DuckDB dialect) of the water search families each notice
# matches through any of its product codes.
TED_CPV_FAMILIES_SQL = r"""
WITH codes AS (
    SELECT DISTINCT publication_number AS notice_id, cpv
    FROM ted_notices, unnest(classification_cpv) AS t(cpv)
)
SELECT DISTINCT notice_id, family FROM (
    SELECT notice_id, 'supply' AS family FROM codes
    WHERE cpv LIKE '6511%' OR cpv LIKE '6510%' OR cpv LIKE '6513%' OR cpv LIKE '4111%' OR cpv LIKE '4110%'
    UNION ALL
    SELECT notice_id, 'sewage' FROM codes WHERE substr(cpv, 1, 4) BETWEEN '9040' AND '9048'
    UNION ALL
    SELECT notice_id, 'pipelines' FROM codes
    WHERE cpv IN ('45231300', '45231110') OR cpv LIKE '4523213%' OR substr(cpv, 1, 7) BETWEEN '4523240' AND '4523245'
    UNION ALL
    SELECT notice_id, 'plants' FROM codes WHERE cpv LIKE '45252%' OR cpv = '42912350'
    UNION ALL
    SELECT notice_id, 'irrigation' FROM codes WHERE cpv LIKE '4523212%'
)
"""

def ted_cpv_families(spark: SparkSession, root: str) -> DataFrame:
    return ted.family_matches(_notices(spark, root))


def ted_run_audit(spark: SparkSession, root: str) -> DataFrame:
    return assess(spark, root).groupBy("reason").agg(F.count(F.lit(1)).alias("notices"))


def ted_market_totals(spark: SparkSession, root: str) -> DataFrame:
    return market.market_totals(water_market_report(spark, root))


def ted_sector_summary(spark: SparkSession, root: str) -> DataFrame:
    return market.sector_summary(spark, water_market_report(spark, root))


def ted_country_summary(spark: SparkSession, root: str) -> DataFrame:
    return market.country_summary(water_market_report(spark, root))


def ted_country_sector_pivot(spark: SparkSession, root: str) -> DataFrame:
    return market.country_sector_pivot(water_market_report(spark, root))


def rank_ted_awards(spark: SparkSession, root: str) -> DataFrame:
    rows = ted.report_rows(assess(spark, root), keep_order_columns=True)
    return market.rank_awards(rows).select(F.col("position").cast("bigint"), "notice_id", "value_eur")


def top_ted_awards(spark: SparkSession, root: str, k: int = 20, exclusions: Iterable[str] = ()) -> DataFrame:
    rows = ted.report_rows(assess(spark, root), keep_order_columns=True)
    return market.top_awards(rows, k, exclusions)


def export_award_list(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the ranked award list as one UTF-8 CSV with a header; return the rows read back."""
    rows = ted.report_rows(assess(spark, root), keep_order_columns=True)
    ranked = market.rank_awards(rows)
    path = write_awards_csv(ranked, out_dir, order_by="position", columns=ted.REPORT_COLUMNS)
    return read_awards_csv(spark, path)


def award_list_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ranked award list written as one CSV file (into a new run folder unless
    ``out_dir`` is given), read back from the file."""
    return export_award_list(spark, root, out_dir or os.path.join(scratch(spark, "awards-csv"), "awards"))


def run_report(spark: SparkSession, root: str, out_dir: str) -> dict[str, DataFrame]:
    """The whole report: the assessed notices are persisted once and every output derives from them."""
    assessed = assess(spark, root).persist()
    rows = ted.report_rows(assessed, keep_order_columns=True)
    ranked = market.rank_awards(rows)
    csv_path = write_awards_csv(ranked, os.path.join(out_dir, "awards"), order_by="position",
                                columns=ted.REPORT_COLUMNS)
    report = rows.select(*ted.REPORT_COLUMNS)
    return {
        "awards_csv": read_awards_csv(spark, csv_path),
        "totals": market.market_totals(report),
        "sectors": market.sector_summary(spark, report),
        "countries": market.country_summary(report),
        "pivot": market.country_sector_pivot(report),
        "audit": assessed.groupBy("reason").agg(F.count(F.lit(1)).alias("notices")),
    }
