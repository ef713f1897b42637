"""The award-list CSV: one file with a header, read back equal to the report."""

from __future__ import annotations

import glob
import os

import pytest

from conftest import rows_of_spark
from licita.operators import ted
from licita.plans import report


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_csv_reads_back_as_the_report(spark, data_root, data_set, tmp_dir):
    root = os.path.join(data_root, data_set)
    out = os.path.join(tmp_dir, "awards")
    back = report.award_list_csv(spark, root, out)
    assert rows_of_spark(back) == rows_of_spark(report.water_market_report(spark, root))
    files = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n").split(",") == list(ted.REPORT_COLUMNS)
