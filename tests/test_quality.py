"""Dimension rule checks on built rows that break each rule once; a (table, rule, id)
is reported once even when several rows share the id."""

from __future__ import annotations

from decimal import Decimal

from licita.operators.quality import check_dimensions
from licita.sources.tables import SCHEMAS


def test_each_broken_rule_is_reported(spark):
    # Made-up dimension rows.
    localities = spark.createDataFrame([
        (1, "Vila", "ES", None, "001", 10, None, None),
        (2, "Vila", "ES", None, "001", 20, None, None),   # same name, country and code as 1
        (3, "Vila", "ES", None, None, 30, None, None),    # a null code is never a duplicate
        (3, "Otra", "FR", None, "002", 40, None, None),   # id 3 twice
    ], SCHEMAS["localities"])
    firms = spark.createDataFrame([(10, "Alfa", None), (11, "Alfa", None), (12, None, None)], SCHEMAS["firms"])
    groups = spark.createDataFrame([(100, "G", None, None)], SCHEMAS["firm_groups"])
    members = spark.createDataFrame([
        (1000, 10, 100, None, None), (1001, 99, 100, Decimal("50"), None), (1002, 10, 999, Decimal("101"), None),
        (None, 11, 100, Decimal("-1"), None),
    ], SCHEMAS["group_members"])
    got = sorted(((r.table_name, r.rule, r.id) for r in check_dimensions(localities, firms, groups, members).collect()),
                 key=repr)
    assert got == sorted([
        ("localities", "duplicate id", 3),
        ("localities", "duplicate locality", 1), ("localities", "duplicate locality", 2),
        ("firms", "duplicate name", 10), ("firms", "duplicate name", 11), ("firms", "null name", 12),
        ("group_members", "null id", None), ("group_members", "unknown company", 1001),
        ("group_members", "unknown group", 1002), ("group_members", "percentage out of range", 1002),
        ("group_members", "percentage out of range", None),
    ], key=repr)
