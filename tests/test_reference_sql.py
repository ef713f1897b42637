"""Jobs compared with reference statements run by DuckDB over the same tables,
on the smallest generated data set and on the one with odd rows."""

from __future__ import annotations

import os

import pytest

from conftest import duckdb_views, rows_of_duckdb, rows_of_spark
from licita.plans import analytics, contracts, landing, report

CASES = [
    (contracts.current_decp_versions, contracts.CURRENT_DECP_VERSIONS_SQL, ["decp_awards"]),
    (contracts.window_decp_awards, contracts.DECP_AWARDS_NOTIFIED_IN_2024_SQL, ["decp_awards"]),
    (contracts.boamp_kept_natures, contracts.BOAMP_KEPT_NATURES_SQL, ["boamp_notices"]),
    (contracts.reject_missing_keys, contracts.REJECT_COUNTS_SQL,
     ["place_entries", "gencat_records", "boamp_notices", "decp_awards", "base_contracts"]),
    (contracts.classify_boamp_procedure, contracts.BOAMP_PROCEDURE_TYPES_SQL, ["boamp_notices"]),
    (contracts.count_base_bidders, contracts.BASE_BIDDER_COUNTS_SQL, ["base_contracts"]),
    (contracts.extract_base_cpvs, contracts.BASE_CPV_LISTS_SQL, ["base_contracts"]),
    (contracts.split_base_parties, contracts.BASE_PARTY_LISTS_SQL, ["base_contracts"]),
    (landing.select_landing_periods, landing.LANDING_PERIODS_2024_03_15_TO_06_02_SQL, ["place_entries"]),
    (report.ted_cpv_families, report.TED_CPV_FAMILIES_SQL, ["ted_notices"]),
    (report.dedupe_ted_notices, report.DEDUPED_TED_NOTICES_SQL, ["ted_notices"]),
    (report.drop_ted_false_positives, report.TED_FALSE_POSITIVES_SQL, ["ted_notices"]),
    (analytics.venture_shares, analytics.VENTURE_SHARES_SQL, ["firms"]),
]


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, data_set, job, sql, tables):
    folder = os.path.join(data_root, data_set)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duckdb(duckdb_views(folder, tables), sql)
    assert len(got) == len(want)
    assert got == want
