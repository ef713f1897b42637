"""Status history, renewals, completed awards, the JSON export and the operator directory."""

from __future__ import annotations

import glob
import json
import os
import random
from datetime import date, datetime
from decimal import Decimal

from licita.operators import registry
from licita.operators.contracts import CONTRACTS_DDL, KEY
from licita.plans.contracts import unified_contracts
from licita.sources.sinks import export_json, read_json_export


def contract_rows(spark, *rows: dict):
    """Contracts with the given columns, all others null."""
    names = [c.split(" ")[0] for c in CONTRACTS_DDL.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CONTRACTS_DDL)


def test_exports_hold_every_contract_once(spark, tmp_dir):
    title = 'A "b"\r\nc d \\ é\U0001f6b0\t'
    rows = [{"source": "S", "source_id": "1", "lot_number": "0", "contract_title": title, "award_value": Decimal("9999999999999999.10"), "is_concession": False,
             "cpv_codes": ["1", "2"], "date_published": datetime(2024, 3, 31, 2, 30), "date_awarded": date(1999, 12, 31)},
            {"source": "S", "source_id": "2", "lot_number": "0", "award_value": Decimal("0.00")}]
    table = contract_rows(spark, *rows)
    first, path = (export_json(table, tmp_dir) for _ in range(2))
    assert first != path
    lines = [line for name in glob.glob(os.path.join(path, "part-*")) for line in open(name, encoding="utf-8", newline="\n")]
    objects = sorted((json.loads(line, parse_float=Decimal) for line in lines), key=lambda o: o["source_id"])
    assert objects == [rows[0] | {"date_published": "2024-03-31T02:30:00", "date_awarded": "1999-12-31"}, rows[1]]
    back = read_json_export(spark, path)
    assert back.fillna("").orderBy("source_id").collect()[0] == table.fillna("").orderBy("source_id").collect()[0]
    assert [r.cpv_codes for r in back.orderBy("source_id").collect()] == [["1", "2"], []]


def test_the_directory_lists_both_networks_of_every_town(spark):
    towns = spark.createDataFrame([(1, "FR", "Ville", 5), (2, "ES", "Villa", None)], "id long, country string, name string, population int")
    ids = {(r.locality_id, r.asset_type): r.asset_id for r in registry.default_assets(towns).collect()}
    fields = "operator string, management_type string, start_date date, end_date date"
    services = spark.createDataFrame([(1, ids[1, "water_network"], None, "public", None, None), (None, 77, "Elsewhere", "public", None, None)],
                                     f"locality_id long, asset_id long, {fields}")
    concessions = spark.createDataFrame([(ids[2, "sewer_network"], "Aguas", "private", date(2020, 1, 1), date(2021, 1, 1))], f"asset_id long, {fields}")
    got = {(r.locality_id, r.asset_type): tuple(r)[2:] for r in registry.operator_directory(towns, services, concessions).collect()}
    none = (None,) * 5
    assert got == {(1, "water_network"): ("FR", "Ville", 5, "registry", None, "public", None, None), (1, "sewer_network"): ("FR", "Ville", 5, *none),
                   (2, "sewer_network"): ("ES", "Villa", None, "concession", "Aguas", "private", date(2020, 1, 1), date(2021, 1, 1)),
                   (2, "water_network"): ("ES", "Villa", None, *none)}
