"""Water-asset registry jobs over the French water-service extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.operators import registry
from licita.plans.contracts import FEEDS, count_outcomes, outcome_of
from licita.plans.workspace import scratch
from licita.sources.tables import read_table
from licita.sources.warehouse import Warehouse


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "sispea_services"), read_table(spark, root, "localities")


def normalize_sispea(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = _inputs(spark, root)
    return registry.normalize_services(rows).select(
        "sheet_row", "asset_type", "management_type", "operator", "contract_type", "ca", "start_date",
        "end_date", "siren", "insee")


def sispea_asset_metadata(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = _inputs(spark, root)
    return rows.select("sheet_row", registry.asset_metadata(rows).alias("metadata"))


def link_sispea_communes(spark: SparkSession, root: str) -> DataFrame:
    rows, localities = _inputs(spark, root)
    return registry.link_communes(rows, localities).select("sheet_row", "type_collectivite", "locality_id")


def load_registry(spark: SparkSession, rows: DataFrame, localities: DataFrame,
                  warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Upsert the services into the warehouse's assets and operators; return both new tables.

    Asset ids are hashed from the natural key, so reloading the same extract
    keeps every id and replaces each asset's single operator row.
    """
    services = registry.services_to_assets(rows, localities).persist()
    current = warehouse.read_with("assets", registry.ORDER)
    assets = warehouse.write("assets", registry.upsert_assets(current, services))
    operators = warehouse.write("assets_operators",
                                registry.upsert_operators(warehouse.read("assets_operators"),
                                                          registry.operators_table(services)))
    services.unpersist()
    return assets, operators


def upsert_assets(warehouse: Warehouse, rows: DataFrame, localities: DataFrame) -> DataFrame:
    """Insert or update the batch's assets on their natural key and write the new table.

    A batch row updates ``ca`` and ``metadata`` of the asset with its natural
    key unless the stored ones came from a later sheet row, else it is
    inserted; within the batch the greatest sheet row wins, so the result is
    that of one load of the whole extract.
    Ids hash the natural key, so no existing id changes and no lookup of ids
    is needed.
    """
    services = registry.services_to_assets(rows, localities)
    current = warehouse.read_with("assets", registry.ORDER)
    return warehouse.write("assets", registry.upsert_assets(current, services))


def asset_rows(assets: DataFrame) -> DataFrame:
    return assets.select(F.col("id").alias("asset_id"), "asset_type", "locality_id", "ca", "metadata")


def service_outcomes(rows: DataFrame, localities: DataFrame) -> DataFrame:
    """How many service rows a load keeps and how many it skips: communes without a locality."""
    codes = (localities.where("country = 'FR'").select(F.trim("municipality_code").alias("_insee")).distinct()
             .withColumn("_known", F.lit(True)))
    marked = rows.withColumn("_insee", F.trim("insee")).join(codes, "_insee", "left")
    lost = (F.trim("type_collectivite") == "Commune") & F.col("_known").isNull()
    return count_outcomes(marked, "sispea_services", F.when(lost, "skipped").otherwise("loaded"))


def load_sispea_registry(spark: SparkSession, root: str) -> DataFrame:
    rows, localities = _inputs(spark, root)
    services = registry.services_to_assets(rows, localities)
    return services.select("asset_type", "locality_id", "sispea_id", "entity_name", "management_type",
                           "operator", "contract_type", "start_date", "end_date")


def water_operator_shares(spark: SparkSession, root: str) -> DataFrame:
    return registry.operator_shares(registry.services_to_assets(*_inputs(spark, root)))


def expiring_water_services(spark: SparkSession, root: str, as_of: str = "2026-01-01", months: int = 24) -> DataFrame:
    rows, localities = _inputs(spark, root)
    return registry.expiring_services(registry.services_to_assets(rows, localities), localities, as_of, months)


def registry_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rows, localities = _inputs(spark, root)
    wh = Warehouse(spark, scratch(spark, "registry"))
    return load_registry(spark, rows, localities, wh)


def load_sispea_operators(spark: SparkSession, root: str) -> DataFrame:
    _, operators = registry_tables(spark, root)
    return operators.select("asset_id", "operator", "management_type", "contract_type", "start_date", "end_date")


def water_supply_view(spark: SparkSession, root: str) -> DataFrame:
    assets, operators = registry_tables(spark, root)
    view = registry.water_supply(assets, operators, read_table(spark, root, "localities"))
    return view.select("asset_id", "country", "municipality", "municipality_code", "population", "ca",
                       "operator", "management_type", "start_date", "end_date")


def ensure_default_assets(spark: SparkSession, root: str) -> DataFrame:
    return registry.default_assets(read_table(spark, root, "localities"))


def create_warehouse(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Create every warehouse table empty and typed, seed the shared code lists, and
    load the product-code labels, localities and company tables from ``root``.

    Returns one row per table with its column and row counts.
    """
    wh = Warehouse(spark, location or scratch(spark, "warehouse"))
    wh.create()
    wh.seed("ref_cpv_codes", read_table(spark, root, "cpv_labels"))
    for table, source in (("localities", "localities"), ("companies", "firms"),
                          ("companies_groups", "firm_groups"), ("companies_groups_memberships", "group_members")):
        wh.seed(table, read_table(spark, root, source), key="id")
    return wh.summary()


def audit_feed_syncs(spark: SparkSession, root: str) -> DataFrame:
    """How many records of each contract feed and of the water services a full sync loads,
    skips and rejects.  Each feed is scanned once, for the few columns that decide."""
    out = service_outcomes(*_inputs(spark, root))
    for table in FEEDS:
        out = out.unionByName(count_outcomes(read_table(spark, root, table), table, outcome_of(table)))
    return out
