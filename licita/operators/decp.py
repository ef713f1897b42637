"""French award data snapshot (DECP) to contracts rows.

The snapshot is typed Parquet; the current-version filter is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita import rules
from licita.functions.text import lookup, round_money
from licita.operators.contracts import ARRIVAL, conform

SOURCE = "FR_DECP"
REQUIRED = ("uid",)


def current_versions(df: DataFrame) -> DataFrame:
    """Rows flagged as the current version; false and null are dropped."""
    return df.where(F.col("donneesActuelles"))


def window_by_notification(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Rows notified within [start, end], the whole end day included.

    An undated row is kept only when there is no lower bound.
    """
    c = F.col("dateNotification")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (c < F.date_add(F.lit(end).cast("date"), 1))
    if start is None:
        cond = cond | c.isNull()
    return df.where(cond)


def normalize(df: DataFrame) -> DataFrame:
    """Contracts columns of the current versions; one amount feeds both estimate and award."""
    amount = round_money("montant")
    months = F.col("dureeMois")
    place = F.concat_ws(", ", "acheteur_commune_nom", "acheteur_departement_nom", "acheteur_region_nom")
    return current_versions(df).where(F.col("uid").isNotNull()).select(
        F.col("uid").alias("source_id"),
        F.lit("0").alias("lot_number"),
        F.col("id").alias("reference_number"),
        F.col("sourceFile").alias("source_url"),
        F.lit("formalized").alias("status"),
        lookup(rules.DECP_NATURES, "type").alias("contract_nature"),
        F.coalesce(F.col("nature").isin(*rules.DECP_CONCESSION_NATURES), F.lit(False)).alias("is_concession"),
        F.col("type").alias("contract_type_original"),
        lookup(rules.DECP_PROCEDURES, "procedure").alias("procedure_type"),
        F.lit("can-standard").alias("notice_type"),
        F.col("objet").alias("contract_title"),
        F.when(months != 0, F.concat(months.cast("string"), F.lit(" MON"))).alias("contract_duration"),
        F.col("acheteur_nom").alias("contracting_authority"),
        F.col("acheteur_id").cast("string").alias("authority_id"),
        lookup(rules.DECP_AUTHORITY_TYPES, "acheteur_categorie").alias("authority_type"),
        F.when(place != "", place).alias("place_of_execution"),
        amount.alias("estimated_value"),
        F.col("titulaire_nom").alias("awardee"),
        F.col("titulaire_id").cast("string").alias("awardee_id"),
        amount.alias("award_value"),
        F.col("offresRecues").alias("num_offers"),
        F.col("datePublicationDonnees").cast("timestamp_ntz").alias("date_published"),
        F.col("datePublicationDonnees").cast("timestamp_ntz").alias("date_updated"),
        F.col("dateNotification").alias("date_awarded"),
        F.when(F.col("codeCPV").isNotNull(), F.array("codeCPV")).otherwise(F.array().cast("array<string>"))
        .alias("cpv_codes"),
        # Latest publication wins (null earliest); the rest of the order only makes ties repeatable.
        F.struct(F.coalesce("datePublicationDonnees", F.lit("0001-01-01").cast("date")).alias("d"),
                 F.coalesce("sourceFile", F.lit("")).alias("f"), F.coalesce("id", F.lit("")).alias("i"),
                 F.coalesce("montant", F.lit(0.0)).alias("m")).alias(ARRIVAL),
    )


def to_contracts(df: DataFrame) -> DataFrame:
    return conform(normalize(df), SOURCE, "FR")
