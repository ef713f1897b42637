"""Spanish platform (PLACE) feed entries to contracts rows.

An entry is one nested row per ATOM ``entry``.  Tender-level fields are a
projection; the fan-out to one row per result or lot is an array transform
followed by ``posexplode``, so neither step shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita import rules
from licita.functions.text import lookup, parse_amount, strip_ws, to_local_timestamp
from licita.operators.contracts import ARRIVAL, conform

SOURCE = "ES_PLACE"
REQUIRED = ("folder_id",)

_TYPE_NATURE = {k: v[0] for k, v in rules.PLACE_TYPE_CODES.items() if v[0]}
_TYPE_CONCESSION = [k for k, v in rules.PLACE_TYPE_CODES.items() if v[1]]
_TYPE_NAME = {k: v[2] for k, v in rules.PLACE_TYPE_CODES.items()}


def _last_id(scheme: str) -> Column:
    """ID of the last party identification with this scheme name."""
    ids = F.filter("party.PartyIdentification", lambda p: p["schemeName"] == scheme)
    return F.try_element_at(ids, F.lit(-1))["ID"]


def folder_fields(entries: DataFrame) -> DataFrame:
    """Tender-level contracts fields of each entry with a folder id (repeats kept)."""
    unit = F.coalesce(F.col("project.unitCode"), F.lit("MON"))
    duration = F.when(F.col("project.DurationMeasure").isNotNull(),
                      F.concat_ws(" ", F.col("project.DurationMeasure"), unit))
    return entries.where(F.col("folder_id").isNotNull()).withColumns({
        "authority_id": _last_id("NIF"),
        "authority_dir3": _last_id("DIR3"),
        "source_url": F.get("links", 0),
        "contract_nature": lookup(_TYPE_NATURE, "project.TypeCode"),
        "is_concession": F.coalesce(F.col("project.TypeCode").isin(*_TYPE_CONCESSION), F.lit(False)),
        "contract_type_original": lookup(_TYPE_NAME, "project.TypeCode"),
        "estimated_value": parse_amount("project.EstimatedOverallContractAmount"),
        "base_budget": parse_amount("project.TaxExclusiveAmount"),
        "contract_duration": duration,
    })


def _nonblank(c: Column) -> Column:
    return c.isNotNull() & (strip_ws(c) != "")


def lot_rows(entries: DataFrame) -> DataFrame:
    """One row per result; else one per distinct non-empty lot id; else one row with lot '0'.

    Each fan-out row is a struct built by array functions, so this is a
    narrow transformation.  ``result_index`` tells apart two results naming
    the same lot.
    """
    lots = F.filter("lots", lambda l: _nonblank(l["ID"]))
    lot_ids = F.array_distinct(F.transform(lots, lambda l: l["ID"]))

    def lot_name(lot_id: Column) -> Column:
        named = F.filter(lots, lambda l: l["ID"] == lot_id)
        return F.try_element_at(named, F.lit(-1))["Name"]

    def from_result(r: Column, i: Column) -> Column:
        lot_id = F.when(_nonblank(r["LotID"]), r["LotID"])
        return F.struct(
            i.alias("result_index"),
            F.coalesce(lot_id, F.lit("0")).alias("lot_number"),
            F.when(lot_id.isNotNull(), lot_name(lot_id)).alias("lot_title"),
            r["ResultCode"].alias("result_code"),
            F.get(r["WinningParty"], 0)["Name"].alias("awardee"),
            F.get(r["WinningParty"], 0)["ID"].alias("awardee_id"),
            strip_ws(r["ReceivedTenderQuantity"]).try_cast("int").alias("num_offers"),
            parse_amount(r["TaxExclusiveAmount"]).alias("award_value"),
            parse_amount(r["PayableAmount"]).alias("award_value_with_tax"),
            to_local_timestamp(r["IssueDate"]).cast("date").alias("date_contract_start"),
        )

    def from_lot(lot_id: Column, i: Column) -> Column:
        return F.struct(
            F.lit(None).cast("int").alias("result_index"), lot_id.alias("lot_number"),
            lot_name(lot_id).alias("lot_title"), F.lit(None).cast("string").alias("result_code"),
            F.lit(None).cast("string").alias("awardee"), F.lit(None).cast("string").alias("awardee_id"),
            F.lit(None).cast("int").alias("num_offers"), F.lit(None).cast("decimal(18,2)").alias("award_value"),
            F.lit(None).cast("decimal(18,2)").alias("award_value_with_tax"),
            F.lit(None).cast("date").alias("date_contract_start"),
        )

    single = F.array(from_lot(F.lit("0"), F.lit(0)))
    rows = (F.when(F.size("results") > 0, F.transform("results", from_result))
            .when(F.size(lot_ids) > 0, F.transform(lot_ids, from_lot))
            .otherwise(single))
    return entries.withColumn("_row", F.explode(rows)).select("*", "_row.*").drop("_row")


def status(result_code: Column, folder_status: Column) -> Column:
    """A known result code overrides the folder status; unknown folder status is 'announced'."""
    return F.coalesce(lookup(rules.PLACE_RESULT_STATUS, result_code),
                      lookup(rules.PLACE_FOLDER_STATUS, folder_status), F.lit("announced"))


def arrival(result_index: Column | None = None) -> Column:
    """Arrival order: archive, member (as text), position, then result index."""
    return F.struct(F.col("archive"), F.col("member"), F.col("position"),
                    F.coalesce(result_index if result_index is not None else F.lit(0), F.lit(0)).alias("ri"))


def normalize(entries: DataFrame) -> DataFrame:
    """Contracts columns, one row per tender lot of each entry with a folder id."""
    rows = lot_rows(folder_fields(entries))
    codes = F.filter(F.coalesce(F.col("project.ItemClassificationCode"), F.array()),
                     lambda c: c.isNotNull() & (c != ""))
    return rows.select(
        F.col("entry_id").alias("source_id"), "lot_number",
        F.col("folder_id").alias("reference_number"), "source_url",
        status(F.col("result_code"), F.col("folder_status")).alias("status"),
        "contract_nature", "is_concession", "contract_type_original",
        F.col("project.Name").alias("contract_title"), "lot_title", "contract_duration",
        F.col("party.PartyName").alias("contracting_authority"), "authority_id",
        lookup(rules.PLACE_AUTHORITY_TYPES, "party.ContractingPartyTypeCode").alias("authority_type"),
        "authority_dir3", F.col("project.CountrySubentityCode").alias("nuts_code"),
        "estimated_value", "base_budget", "awardee", "awardee_id", "award_value", "award_value_with_tax",
        "num_offers", to_local_timestamp("updated").alias("date_updated"), "date_contract_start",
        codes.alias("cpv_codes"),
        arrival(F.col("result_index")).alias(ARRIVAL),
        "archive", "member", "position", "result_index", "updated",
    )


def to_contracts(entries: DataFrame) -> DataFrame:
    return conform(normalize(entries), SOURCE, "ES")
