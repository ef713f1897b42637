"""The canonical contracts table: column set, conforming feeds to it, rejects.

One row per tender lot, keyed by (source, source_id, lot_number); lot '0'
means the tender has no lots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita.functions.text import strip_ws

KEY = ("source", "source_id", "lot_number")

# Column name -> Spark type, in table order.
CONTRACT_COLUMNS = {
    "source": "string",
    "source_id": "string",
    "lot_number": "string",
    "reference_number": "string",
    "source_url": "string",
    "status": "string",
    "contract_nature": "string",
    "is_concession": "boolean",
    "contract_type_original": "string",
    "procedure_type": "string",
    "notice_type": "string",
    "contract_title": "string",
    "lot_title": "string",
    "contract_duration": "string",
    "contracting_authority": "string",
    "authority_id": "string",
    "authority_type": "string",
    "authority_dir3": "string",
    "place_of_execution": "string",
    "nuts_code": "string",
    "country": "string",
    "estimated_value": "decimal(18,2)",
    "estimated_value_currency": "string",
    "base_budget": "decimal(18,2)",
    "base_budget_currency": "string",
    "awardee": "string",
    "awardee_id": "string",
    "award_value": "decimal(18,2)",
    "award_value_with_tax": "decimal(18,2)",
    "award_value_currency": "string",
    "num_offers": "int",
    "excluded_low_offers": "boolean",
    "date_published": "timestamp_ntz",
    "date_updated": "timestamp_ntz",
    "date_awarded": "date",
    "date_contract_start": "date",
    "eu_funded": "boolean",
    "is_aggregated": "boolean",
    "cpv_codes": "array<string>",
    "last_synced_at": "timestamp_ntz",
}

CONTRACTS_DDL = ", ".join(f"{k} {v}" for k, v in CONTRACT_COLUMNS.items())

# Column defaults of the table.
DEFAULTS = {
    "lot_number": "0",
    "is_concession": False,
    "estimated_value_currency": "EUR",
    "base_budget_currency": "EUR",
    "award_value_currency": "EUR",
}

# Longest allowed text per key or reference column.
MAX_LENGTHS = {"source_id": 500, "lot_number": 500, "reference_number": 500}

# Ordering column carried from normalisation to the merge: later sorts higher.
ARRIVAL = "_arrival"


def conform(df: DataFrame, source: str, country: str, extra: Sequence[str] = (ARRIVAL,)) -> DataFrame:
    """Select the table's columns in order, with typed nulls or defaults for absent ones.

    ``extra`` columns (such as the arrival order) are kept after the table's columns.
    """
    have = set(df.columns)
    cols: list[Column] = []
    for name, dtype in CONTRACT_COLUMNS.items():
        if name == "source":
            c = F.lit(source)
        elif name == "country" and "country" not in have:
            c = F.lit(country)
        elif name in have:
            c = F.col(name)
            if name in DEFAULTS:
                c = F.coalesce(c, F.lit(DEFAULTS[name]))
        elif name in DEFAULTS:
            c = F.lit(DEFAULTS[name])
        else:
            c = F.lit(None)
        cols.append(c.cast(dtype).alias(name))
    return df.select(*cols, *[F.col(e) for e in extra if e in have])


def missing_key_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """'missing <col>' for the first required id that is null or blank after trimming; else null."""
    out = F.lit(None).cast("string")
    for name, c in reversed(list(checks)):
        out = F.when(c.isNull() | (strip_ws(c) == ""), F.lit(f"missing {name}")).otherwise(out)
    return out


def split_rejects(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected rows with a ``reject_reason``) for the feed's required ids."""
    reason = missing_key_reason([(c, F.col(c)) for c in required])
    tagged = df.withColumn("reject_reason", reason)
    return (tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"),
            tagged.where(F.col("reject_reason").isNotNull()))


def contract_columns(df: DataFrame) -> DataFrame:
    """Only the table's columns (drops carried ordering columns)."""
    return df.select(*CONTRACT_COLUMNS)
