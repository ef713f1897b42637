"""The Spanish platform sync against a plain-Python fan-out and latest-arrival pick."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest

from licita.plans import contracts

RESULT_STATUS = {"1": "announced", "2": "evaluation", "3": "awarded", "4": "deserted", "5": "cancelled",
                 "6": "cancelled", "7": "cancelled", "8": "formalized", "9": "formalized"}
FOLDER_STATUS = {"PUB": "announced", "EV": "evaluation", "ADJ": "awarded", "RES": "formalized",
                 "ANUL": "cancelled", "PRE": "prior-notice"}


def _amount(text):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    return d.quantize(Decimal("0.01")) if d.is_finite() else None


def _local_time(text):
    if text is None:
        return None
    s = text.strip()[:19]
    for fmt in ("%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(s, fmt)
        except ValueError:
            pass
    return None


def expected(entries: pd.DataFrame) -> dict:
    best = {}
    for r in entries.itertuples():
        if r.folder_id is None:
            continue
        folder = FOLDER_STATUS.get(r.folder_status, "announced")
        results = list(r.results) if r.results is not None else []
        lot_ids = [lot["ID"] for lot in (r.lots if r.lots is not None else []) if lot["ID"] not in (None, "")]
        if results:
            fan = [(res["LotID"] or "0", RESULT_STATUS.get(res["ResultCode"], folder),
                    _amount(res["TaxExclusiveAmount"]), i) for i, res in enumerate(results)]
        elif lot_ids:
            fan = [(lot, folder, None, 0) for lot in dict.fromkeys(lot_ids)]
        else:
            fan = [("0", folder, None, 0)]
        codes = r.project["ItemClassificationCode"] if r.project is not None else None
        cpvs = tuple(codes) if codes is not None else ()
        for lot, status, value, i in fan:
            cand = ((r.archive, r.member, r.position), i, status, value, _local_time(r.updated), cpvs)
            key = (r.entry_id, lot)
            if key not in best or cand[:2] > best[key][:2]:
                best[key] = cand
    return {k: v[2:] for k, v in best.items()}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_place_sync_matches_plain_python(spark, data_root, data_set):
    root = os.path.join(data_root, data_set)
    want = expected(pd.read_parquet(os.path.join(root, "place_entries.parquet")))
    got = {(r.source_id, r.lot_number): (r.status, r.award_value, r.date_updated, tuple(r.cpv_codes))
           for r in contracts.sync_place_contracts(spark, root).collect()}
    assert got == want
