"""Single fields of the feeds on built rows, each with the value that is easy to get wrong."""

from __future__ import annotations

import datetime
import json

from licita import rules
from licita.operators import analytics, boamp, gencat, registry
from licita.plans.landing import select_landing_periods


def test_a_later_root_keeps_the_nuts_code_of_an_earlier_one(spark):
    documents = [
        ({"organisme": {"codeNUTS": "FRJ1"}, "DSP": {"organisme": {}}}, "FRJ1"),
        ({"organisme": {"codeNUTS": "FRJ1"}, "MARCHE": {"organisme": {"codeNUTS": "FRK2"}}}, "FRK2"),
        ({"description": {"lot": {"lieuCodeNUTS": {"codeNUTS": "FR10"}}}, "organisme": {"codeNUTS": "FRJ1"}}, "FR10"),
        ({"description": {"lot": [{"lieuCodeNUTS": {"codeNUTS": "FR10"}}]}, "organisme": {"codeNUTS": "FRJ1"}}, "FRJ1"),
        ([], None),
    ]
    rows = spark.createDataFrame([(json.dumps(d), want) for d, want in documents], "donnees string, want string")
    for r in boamp.with_notice_details(rows).collect():
        assert r.details.nuts_code == r.want


def test_only_counts_lose_a_decimal_part_in_asset_metadata(spark):
    fields = ["sispea_id", "siren", "type_collectivite", "entity_name", "nb_communes", "nb_communes_entity", "pop", "mode_gestion"]
    rows = spark.createDataFrame([("7", "210100012.0", " Commune ", "", "3.0", "0", None, "Régie")], ", ".join(f"{c} string" for c in fields))
    assert json.loads(rows.select(registry.asset_metadata(rows)).first()[0]) == {
        "sispea_id": "7", "siren": "210100012.0", "type_collectivite": "Commune", "nb_communes": 3, "mode_gestion": "Régie"}


def test_absurd_durations_do_not_stop_a_job(spark):
    texts = {"2 anys 1 mes": (25, datetime.date(2026, 2, 28)), "999999999 anys": (None, None), "99999999 anys": (1199999988, None),
             "12": (12, datetime.date(2025, 1, 31)), "0": (0, None)}
    rows = spark.createDataFrame([(t, "2024-01-31", None) for t in texts],
                                 "durada_contracte string, data_formalitzacio_contracte string, data_adjudicacio_contracte string")
    assert {r.durada_contracte: (r.months, r.end_date) for r in gencat.contract_term(rows).collect()} == texts


def test_archives_without_a_month_are_not_selected(spark, tmp_dir):
    names = ["feed_202404_1.zip", "feed_209999_1.zip", "feed.zip", "feed_202501_1.zip"]
    spark.createDataFrame([(n,) for n in names], "archive string").write.parquet(f"{tmp_dir}/place_entries.parquet")
    assert [r.month for r in select_landing_periods(spark, tmp_dir).collect()] == ["202404"]


def test_labels_follow_the_code_lists(spark):
    rows = spark.createDataFrame([("S", "1", "0", "evaluation", "works", "minor", None, "unlisted")], """source string, source_id string,
        lot_number string, status string, contract_nature string, procedure_type string, authority_type string, notice_type string""")
    assert tuple(analytics.label_contracts(rows).first()) == (
        "S", "1", "0", "evaluation", "Under evaluation", "Works", "Minor contract", None, None)
    assert {"archived"} <= rules.STATUSES.keys() and {"comp-tend"} <= rules.PROCEDURE_TYPES.keys()
