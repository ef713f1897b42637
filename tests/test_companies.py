"""Company links, competition and water operators against plain Python; all names are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from licita.operators import analytics, companies, registry

CONTRACT = ("source string, source_id string, lot_number string, status string, contracting_authority string, awardee string, "
            "award_value decimal(18,2), num_offers int")


@pytest.fixture(scope="module")
def contracts() -> list[tuple]:
    chosen = random.Random(3)
    names = ["Agua SL", " Agua SL ", "AGUA  sl", "Obras SA", "Obras\tSA", "Ñandú", "ñandú", "", None, " ", "A | B"]
    return [(chosen.choice("XY"), str(k), "0", chosen.choice(("awarded", "formalized", "announced", None)), chosen.choice(("Town", " Town", "town", "", None, "City")),
             chosen.choice(names), chosen.choice((None, Decimal("0.00"), Decimal("10.50"), Decimal("10.50"), Decimal("-1.00"), Decimal(k))), chosen.choice((None, 0, 1, 1, 2)))
            for k in range(400)]


def test_unknown_awardees_get_the_firm_they_probably_are(spark, contracts):
    firms = [(5, "Agua SL"), (7, "obras sa"), (6, "OBRAS SA "), (8, "ÑANDÚ")]
    got = {r.awardee: (r.contracts, r.award_total, r.firm_id)
           for r in companies.propose_links(spark.createDataFrame(contracts, CONTRACT), spark.createDataFrame(firms, "id long, name string")).collect()}
    wanted: dict = {}
    for *_, awardee, value, _ in contracts:
        name = (awardee or "").strip()
        if name and name not in {n for _, n in firms}:
            n, total, _ = wanted.get(name, (0, None, None))
            normal = " ".join(name.lower().split())
            wanted[name] = (n + 1, total if value is None else (total or 0) + value,
                            min((i for i, firm in firms if " ".join(firm.lower().split()) == normal), default=None))
    assert got == wanted and got["AGUA  sl"][2] == 5 and got["Obras\tSA"][2] == 6


def test_competition_of_each_authority(spark, contracts):
    got = {(r.source, r.authority): tuple(r)[2:] for r in analytics.authority_competition(spark.createDataFrame(contracts, CONTRACT)).collect()}
    rows = defaultdict(list)
    for r in contracts:
        if r[3] in ("awarded", "formalized") and (r[4] or "").strip():
            rows[r[0], r[4].strip()].append(r)
    assert got.keys() == rows.keys()
    for key, own in rows.items():
        bids = [r[7] for r in own if r[7]]
        sums: dict = defaultdict(Decimal)
        for r in own:
            if r[6] is not None and r[6] > 0 and (r[5] or "").strip():
                sums[r[5].strip()] += r[6]
        top = min(sums, key=lambda s: (-sums[s], s))
        assert got[key][:4] == (len(own), bids.count(1) / len(bids), len(sums), top)
        assert got[key][4] == pytest.approx(float(sums[top] / sum(sums.values())))
    alone = analytics.authority_competition(spark.createDataFrame([("X", "1", "0", "awarded", "T", None, None, None)], CONTRACT)).collect()
    assert [tuple(r) for r in alone] == [("X", "T", 1, None, 0, None, None)]


def test_operators_by_people_served_and_contracts_that_end(spark):
    rows = [("water", "A", 5, "private", date(2026, 1, 1), 1), ("water", "A", None, "private", date(2027, 12, 31), None), ("water", "B", 5, "private", date(2028, 1, 1), 1),
            ("water", None, 9, "private", date(2025, 12, 31), 1), ("sewer", "B", None, "public", date(2026, 5, 5), 1), ("sewer", "C", None, "private", None, 1)]
    services = spark.createDataFrame([(t, o, p, m, d, loc, str(k), "e") for k, (t, o, p, m, d, loc) in enumerate(rows)],
                                     "asset_type string, operator string, population_served long, management_type string, end_date date, "
                                     "locality_id long, sispea_id string, entity_name string")
    assert sorted(map(tuple, registry.operator_shares(services).collect())) == [
        ("sewer", "B", 1, 0, None, 1), ("sewer", "C", 1, 0, None, 2), ("water", "A", 2, 5, 0.5, 1), ("water", "B", 1, 5, 0.5, 2)]
    towns = spark.createDataFrame([(1, "Ville")], "id long, name string")
    ending = registry.expiring_services(services, towns, "2026-01-01", 24).collect()
    assert sorted((r.sispea_id, r.municipality) for r in ending) == [("0", "Ville"), ("1", None)]
