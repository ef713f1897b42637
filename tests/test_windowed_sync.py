"""Syncs of a range of dates, and what a sync does with each record."""

from __future__ import annotations

import json
import os
from collections import Counter

from licita.plans import contracts, registry
from licita.sources.tables import SCHEMAS, read_table
from licita.sources.warehouse import BUCKETS, Warehouse


def base_rows(spark, *rows: tuple[int | None, int, str | None, float]):
    """Portuguese contracts of (id, sheet year, publication date, price)."""
    lines = [json.dumps({"idcontrato": i, "sheet_year": year, "dataPublicacao": day and f"{day}T00:00:00", "precoContratual": price})
             for i, year, day, price in rows]
    from pyspark.sql import functions as F

    return spark.createDataFrame([(line,) for line in lines], "line string").select(
        F.from_json("line", f"struct<{SCHEMAS['base_contracts']}>").alias("r")).select("r.*")


def test_a_window_leaves_other_contracts_untouched(spark, tmp_dir):
    warehouse = Warehouse(spark, os.path.join(tmp_dir, "warehouse"))
    table, clock = "base_contracts", contracts.DEFAULT_CLOCK
    raw = base_rows(spark, (1, 2023, "2023-05-01", 1.0), (2, 2023, "2023-06-01", 2.0), (None, 2024, "2024-02-01", 9.0), (3, 2023, None, 3.0))
    contracts.sync_records(raw, table, warehouse, clock)
    later = base_rows(spark, (1, 2024, "2024-12-31", 10.0), (2, 2024, "2025-01-01", 20.0), (None, 2024, "2024-02-01", 9.0), (4, 2024, None, 4.0))
    within = contracts.changed_within(table, "2024-01-01", "2024-12-31")
    contracts.sync_records(later, table, warehouse, clock.replace(year=2027), within)
    got = {r.source_id: (float(r.award_value), r.last_synced_at.year) for r in warehouse.read("contracts").collect()}
    assert got == {"1": (10.0, 2027), "2": (2.0, clock.year)}
    assert {r.outcome: r.records for r in warehouse.read("sync_outcomes").collect()} == {"loaded": 1, "skipped": 2, "rejected": 1}
    assert warehouse.read("rejects").count() == 1  # the same record without an id, synced twice


def test_a_small_batch_keeps_the_files_of_other_buckets(spark, tmp_dir):
    warehouse = Warehouse(spark, os.path.join(tmp_dir, "warehouse"))
    contracts.sync_records(base_rows(spark, *((k, 2023, "2023-05-01", 1.0) for k in range(200))), "base_contracts", warehouse)
    before = warehouse.newest_buckets("PT_BASE")
    for _ in range(2):
        contracts.sync_records(base_rows(spark, (7, 2024, "2024-05-01", 5.0)), "base_contracts", warehouse)
    after = warehouse.newest_buckets("PT_BASE")
    assert len(before) == BUCKETS and sum(after[b] != before[b] for b in before) == 1 and after.keys() == before.keys()
    got = {r.source_id: float(r.award_value) for r in warehouse.read("contracts").collect()}
    assert got == {str(k): 5.0 if k == 7 else 1.0 for k in range(200)}


def test_a_large_bucket_is_written_by_several_tasks(spark, tmp_dir):
    warehouse = Warehouse(spark, os.path.join(tmp_dir, "warehouse"))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for name, size in small.items():
        spark.conf.set(name, size)
    try:
        contracts.sync_records(base_rows(spark, *((k, 2023, "2023-05-01", 1.0) for k in range(4000))), "base_contracts", warehouse)
    finally:
        for name in small:
            spark.conf.unset(name)
    buckets = warehouse.newest_buckets("PT_BASE").values()
    assert len(buckets) == BUCKETS and all(sum(f.endswith(".parquet") for f in os.listdir(b)) > 1 for b in buckets)
    assert warehouse.read("contracts").select("source_id").distinct().count() == 4000


def test_windows_take_dates_as_written(spark):
    days = ["2024-01-01T23:59:59-12:00", "2024-12-31", "2023-12-31T23:59:59Z", "2025-01-01", None, "soon"]
    rows = spark.createDataFrame([(d, d, d) for d in days], "updated string, updated_at string, dateparution string")
    found = {table: [r[0] for r in rows.select(contracts.changed_within(table, "2024-01-01", "2024-12-31")).collect()]
             for table in ("place_entries", "gencat_records", "boamp_notices")}
    assert found == {"place_entries": [True, True, False, False, True, True], "gencat_records": [True, True, *[False] * 4],
                     "boamp_notices": [True, True, *[False] * 4]}


def test_every_record_has_one_outcome(spark, data_root):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_root, folder)
        got = {(r.feed, r.outcome): r.records for r in registry.audit_feed_syncs(spark, root).collect()}
        assert len(got) == 18
        wanted: Counter = Counter()
        codes = {(r.municipality_code or "").strip() for r in read_table(spark, root, "localities").collect() if r.country == "FR"} - {""}
        for table in {feed for feed, _ in got}:
            for r in read_table(spark, root, table).collect():
                skipped = {"boamp_notices": lambda: r.nature not in ("APPEL_OFFRE", "ATTRIBUTION", "ANNULATION", "PRE-INFORMATION"),
                           "decp_awards": lambda: not r.donneesActuelles, "base_contracts": lambda: r.dataPublicacao is None,
                           "sispea_services": lambda: r.type_collectivite.strip() == "Commune" and (r.insee or "").strip() not in codes}
                ids = {"place_entries": ["folder_id"], "gencat_records": ["codi_expedient", "codi_organ"], "boamp_notices": ["idweb"],
                       "decp_awards": ["uid"], "base_contracts": ["idcontrato"], "sispea_services": []}[table]
                missing = any(not str("" if r[c] is None else r[c]).strip() for c in ids)
                wanted[table, "skipped" if skipped.get(table, lambda: False)() else "rejected" if missing else "loaded"] += 1
        assert {k: n for k, n in got.items() if n} == wanted


def test_a_window_over_all_dates_loads_everything(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    got = {tuple(r) for r in contracts.backfill_contract_window(spark, root, "1900-01-01", "2100-01-01").collect()}
    whole = contracts.unified_contracts(spark, root).select(*contracts.KEY, "status", "date_updated").collect()
    dated = {tuple(r)[:4] for r in whole if r.date_updated is not None or r.source in ("ES_PLACE",)}
    assert {k for k in got if k[0] in ("ES_PLACE", "FR_BOAMP", "PT_BASE")} == {k for k in dated if k[0] in ("ES_PLACE", "FR_BOAMP", "PT_BASE")}
    assert {k[:3] for k in got} <= {tuple(r)[:3] for r in whole}
