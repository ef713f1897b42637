"""Water-asset upsert: loading the extract in parts equals loading it whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from licita.operators import registry
from licita.plans.registry import asset_rows, load_registry, upsert_assets
from licita.sources.tables import SCHEMAS
from licita.sources.warehouse import Warehouse


def service(row, sispea_id, collectivite, kind="Syndicat", insee=None, layout="AEP"):
    # Made-up service rows of the water-service extract.
    return {"layout": layout, "sheet_row": row, "dept": "01", "sispea_id": sispea_id,
            "collectivite": collectivite, "type_collectivite": kind, "siren": "200000001.0", "insee": insee,
            "nb_communes": "3", "entity_name": "Réseau A", "nb_communes_entity": "0", "pop": "1200.0",
            "mode_gestion": "Régie", "statut_operateur": None, "nom_operateur": None,
            "date_debut": "45292", "date_fin": "0"}


def test_parts_in_any_order_equal_one_load(spark, tmp_dir):
    cols = [f.split(" ")[0] for f in SCHEMAS["sispea_services"].split(", ")]
    rows = [service(1, "S1", "Syndicat A"), service(2, "S2", "Syndicat B"),
            service(3, "S1", "Syndicat A (later)"), service(4, "S1", "Syndicat A (latest)"),
            service(5, "S3", "Commune X", kind="Commune", insee="01001"),
            service(6, "S4", "Commune Y", kind="Commune", insee="99999")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMAS["sispea_services"])
    localities = spark.createDataFrame([(7, "X", "FR", None, "01001", 10, None, None)], SCHEMAS["localities"])
    whole = asset_rows(registry.assets_table(registry.services_to_assets(df, localities)))

    wh = Warehouse(spark, tmp_dir)
    load_registry(spark, df.where(F.col("sheet_row") % 2 == 0), localities, wh)
    parts = asset_rows(upsert_assets(wh, df.where(F.col("sheet_row") % 2 == 1), localities))
    got = sorted(tuple(r) for r in parts.collect())
    assert got == sorted(tuple(r) for r in whole.collect())
    cas = sorted(r.ca for r in parts.collect())
    assert cas == ["Commune X", "Syndicat A (latest)", "Syndicat B"]
