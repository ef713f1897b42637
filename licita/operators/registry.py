"""Water-asset registry: French water-service rows to assets and operators.

Asset ids are a hash of the asset's natural key, so a reload, an upsert of
a partial batch and a full load all give an asset the same id without a
sequence or a lookup of existing ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita import rules
from licita.functions.dates import serial_day
from licita.functions.text import blank_to_null, lookup
from licita.operators.common import first_per_key, rank_within

LAYOUT_TYPES = {"AEP": "water_network", "AC": "sewer_network"}
MANAGEMENT_TYPES = {"Régie": "public", "Délégation": "private"}
ASSET_COLUMNS = ("id", "locality_id", "asset_type", "name", "owner", "owner_link", "ca", "ca_link",
                 "latitude", "longitude", "notes", "metadata")
OPERATOR_COLUMNS = ("id", "asset_id", "operator", "management_type", "contract_type", "start_date", "end_date",
                    "tender_link", "notes")


def stable_id(*parts: Column) -> Column:
    """A positive 60-bit id from the first 15 hex digits of the MD5 of the parts.

    Parts are joined with a separator that cannot occur in text, and a null
    part is spelt distinctly, so different keys give different inputs.
    """
    text = F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def asset_id(locality_id: Column, asset_type: Column, sispea_id: Column, entity_name: Column) -> Column:
    """Id of an asset from its natural key: (locality, type) when located, else (type, service, entity)."""
    return F.when(locality_id.isNotNull(), stable_id(F.lit("L"), locality_id, asset_type)) \
        .otherwise(stable_id(F.lit("S"), asset_type, sispea_id, entity_name))


def _no_float_suffix(c: Column) -> Column:
    return F.regexp_replace(c, r"\.0+$", "")


def normalize_services(rows: DataFrame, *more: Column | str) -> DataFrame:
    """Asset and operator fields for both sheet layouts, and ``more`` columns; text trimmed, blank null."""
    t = {c: blank_to_null(c) for c in rows.columns if c not in ("sheet_row",)}
    mgmt = lookup(MANAGEMENT_TYPES, t["mode_gestion"])
    return rows.select(
        "sheet_row",
        lookup(LAYOUT_TYPES, t["layout"]).alias("asset_type"),
        mgmt.alias("management_type"),
        F.coalesce(t["nom_operateur"], F.when(mgmt == "public", t["collectivite"])).alias("operator"),
        t["statut_operateur"].alias("contract_type"),
        t["collectivite"].alias("ca"),
        serial_day(t["date_debut"]).alias("start_date"),
        serial_day(t["date_fin"]).alias("end_date"),
        _no_float_suffix(t["siren"]).alias("siren"),
        _no_float_suffix(t["insee"]).alias("insee"),
        t["sispea_id"].alias("sispea_id"),
        t["entity_name"].alias("entity_name"),
        t["type_collectivite"].alias("type_collectivite"),
        *more,
    )


def _count(c: Column) -> Column:
    n = _no_float_suffix(blank_to_null(c)).try_cast("bigint")
    return F.when(n != 0, n)


def asset_metadata(rows: DataFrame) -> Column:
    """JSON object of the service's descriptive fields, blank and zero members omitted."""
    def text(c: str) -> Column:
        return blank_to_null(c)

    return F.to_json(F.struct(
        text("sispea_id").alias("sispea_id"),
        text("siren").alias("siren"),
        text("type_collectivite").alias("type_collectivite"),
        text("entity_name").alias("entity_name"),
        _count(F.col("nb_communes")).alias("nb_communes"),
        _count(F.col("nb_communes_entity")).alias("nb_communes_entity"),
        _count(F.col("pop")).alias("population_served"),
        text("mode_gestion").alias("mode_gestion"),
    ))


def link_communes(rows: DataFrame, localities: DataFrame) -> DataFrame:
    """Attach a locality to services run by a commune; a commune with no locality is dropped.

    Other bodies keep a null locality.  When several French localities share
    the code, the lowest id wins.
    """
    fr = (localities.where(F.col("country") == "FR")
          .groupBy(F.col("municipality_code").alias("_code")).agg(F.min("id").alias("locality_id")))
    is_commune = blank_to_null("type_collectivite") == "Commune"
    keyed = rows.withColumn("_commune", F.coalesce(is_commune, F.lit(False))) \
        .withColumn("_code", F.when(F.col("_commune"), blank_to_null("insee")))
    joined = keyed.join(fr, "_code", "left")
    return (joined.where(~F.col("_commune") | F.col("locality_id").isNotNull())
            .withColumn("locality_id", F.when(F.col("_commune"), F.col("locality_id")))
            .drop("_commune", "_code"))


def services_to_assets(rows: DataFrame, localities: DataFrame) -> DataFrame:
    """One row per asset natural key from the landed service rows; the greatest sheet row wins.

    Columns: asset id, natural key, asset fields (ca, metadata) and operator fields.
    """
    located = link_communes(rows, localities)
    norm = normalize_services(located, "locality_id", asset_metadata(located).alias("metadata"), _count(F.col("pop")).alias("population_served"))
    keyed = norm.withColumn("asset_id", asset_id(F.col("locality_id"), F.col("asset_type"),
                                                 F.col("sispea_id"), F.col("entity_name")))
    return first_per_key(keyed, ["asset_id"], [F.col("sheet_row").desc()])


# The sheet row an asset's fields were last taken from, stored beside each asset so
# that a later batch replaces them only with a newer row (see ``upsert_assets``).
ORDER = "_sheet_row"


def assets_table(services: DataFrame) -> DataFrame:
    """Asset rows in the registry's column layout, plus the sheet row they came from."""
    return services.select(
        F.col("asset_id").alias("id"), "locality_id", "asset_type", F.col("entity_name").alias("name"),
        F.lit(None).cast("string").alias("owner"), F.lit(None).cast("string").alias("owner_link"),
        "ca", F.lit(None).cast("string").alias("ca_link"), F.lit(None).cast("decimal(10,7)").alias("latitude"),
        F.lit(None).cast("decimal(10,7)").alias("longitude"), F.lit(None).cast("string").alias("notes"),
        "metadata", F.col("sheet_row").alias(ORDER))


def operators_table(services: DataFrame) -> DataFrame:
    """One operator row per asset (the operator's id is derived from the asset's)."""
    return services.select(
        stable_id(F.lit("O"), F.col("asset_id")).alias("id"), "asset_id", "operator", "management_type",
        "contract_type", "start_date", "end_date", F.lit(None).cast("string").alias("tender_link"),
        F.lit(None).cast("string").alias("notes"))


def upsert_assets(assets: DataFrame, batch_services: DataFrame) -> DataFrame:
    """A batch asset updates ``ca`` and ``metadata`` of the asset with its id, else is inserted.

    When the stored assets carry the sheet row their fields came from, a batch
    row replaces them only if it is not older, so loading the extract in
    parts, in any order, gives the table a load of the whole extract gives.
    Other columns of an existing asset are kept.  One full outer join on the id.
    """
    ordered = ORDER in assets.columns
    old = (assets.select(*ASSET_COLUMNS, ORDER) if ordered
           else assets.select(*ASSET_COLUMNS).withColumn(ORDER, F.lit(None).cast("int"))).withColumn("_old", F.lit(True))
    new = assets_table(batch_services).withColumn("_new", F.lit(True))
    j = old.alias("a").join(new.alias("b"), "id", "full")
    take_new = F.col("b._new") & (F.col(f"a.{ORDER}").isNull() | (F.col(f"b.{ORDER}") >= F.col(f"a.{ORDER}")))
    cols = [F.col("id")]
    for c in (*ASSET_COLUMNS[1:], ORDER):
        if c in ("ca", "metadata", ORDER):
            cols.append(F.when(take_new, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c))
        else:
            cols.append(F.when(F.col("a._old"), F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return j.select(*cols)


def upsert_operators(operators: DataFrame, new: DataFrame) -> DataFrame:
    """At most one operator per asset: a new row replaces the asset's existing one."""
    return operators.join(new.select("asset_id"), "asset_id", "left_anti").unionByName(new.select(*operators.columns))


def operator_shares(services: DataFrame) -> DataFrame:
    """Services run and people served by each operator, its share of all people served by assets
    of the type, and its place among them (equal ones by name)."""
    per = services.where("operator IS NOT NULL").groupBy("asset_type", "operator").agg(
        F.count(F.lit(1)).alias("services"), F.coalesce(F.sum("population_served"), F.lit(0)).cast("long").alias("population_served"))
    total = per.groupBy("asset_type").agg(F.sum("population_served").alias("everyone"))
    ranked = rank_within(per, "asset_type", [F.desc("population_served"), F.asc("operator")], "position")
    return ranked.join(total, "asset_type").select("asset_type", "operator", "services", "population_served",
                                                   F.try_divide("population_served", "everyone").alias("share"), "position")


def expiring_services(services: DataFrame, localities: DataFrame, as_of: str, months: int) -> DataFrame:
    """Privately run services whose contract ends within some months from a day on."""
    first = F.lit(as_of).cast("date")
    ending = services.where((F.col("management_type") == "private") & (F.col("end_date") >= first)
                            & (F.col("end_date") < F.add_months(first, months)))
    towns = localities.select(F.col("id").alias("locality_id"), F.col("name").alias("municipality"))
    return ending.join(towns, "locality_id", "left").select(
        "asset_type", "locality_id", "sispea_id", "entity_name", "municipality", "operator", "end_date", "population_served")


def default_assets(localities: DataFrame, existing: DataFrame | None = None,
                   types: Sequence[str] = rules.DEFAULT_ASSET_TYPES) -> DataFrame:
    """Every locality with one asset of each default type; an existing asset of the pair is kept.

    Returns (locality_id, asset_type, asset_id).
    """
    wanted = localities.select(F.col("id").alias("locality_id"),
                               F.explode(F.array(*[F.lit(t) for t in types])).alias("asset_type"))
    fresh = wanted.withColumn("asset_id", asset_id(F.col("locality_id"), F.col("asset_type"),
                                                   F.lit(None), F.lit(None)))
    if existing is None:
        return fresh
    have = (existing.where(F.col("locality_id").isNotNull())
            .groupBy("locality_id", "asset_type").agg(F.min("id").alias("asset_id")))
    return have.unionByName(fresh.join(have.select("locality_id", "asset_type"),
                                       ["locality_id", "asset_type"], "left_anti"))


def operator_directory(localities: DataFrame, services: DataFrame, concessions: DataFrame) -> DataFrame:
    """Both networks of every locality with the last known operator: of the registry's services or
    of a concession award.  Networks without either keep nulls."""
    fields = ("operator", "management_type", "start_date", "end_date")
    known = (services.where("locality_id IS NOT NULL").select("asset_id", F.lit("registry").alias("origin"), *fields)
             .unionByName(concessions.select("asset_id", F.lit("concession").alias("origin"), *fields)))
    towns = localities.select(F.col("id").alias("locality_id"), "country", F.col("name").alias("municipality"), "population")
    return (default_assets(localities).join(towns, "locality_id").join(known, "asset_id", "left")
            .select("locality_id", "asset_type", "country", "municipality", "population", "origin", *fields))


def water_supply(assets: DataFrame, operators: DataFrame, localities: DataFrame) -> DataFrame:
    """One row per operated water network, with its locality's details where known."""
    loc = localities.select(F.col("id").alias("locality_id"), "country", F.col("name").alias("municipality"),
                            "municipality_code", "population")
    return (assets.where(F.col("asset_type") == "water_network")
            .join(operators.select("asset_id", "operator", "management_type", "contract_type", "start_date",
                                   "end_date", "tender_link", F.col("notes").alias("operator_notes")),
                  F.col("id") == F.col("asset_id"))
            .join(loc, "locality_id", "left")
            .select("asset_id", "country", "municipality", "municipality_code", "population", "owner", "ca",
                    "operator", "management_type", "contract_type", "start_date", "end_date", "tender_link",
                    F.col("operator_notes").alias("notes"), "metadata"))
