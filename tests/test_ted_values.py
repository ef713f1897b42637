"""Notice amounts and euro values against a plain-Python reading of the same JSON texts."""

from __future__ import annotations

import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from licita import rules
from licita.plans import report

CENT = Decimal("0.01")


def _loads(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def _absent(v) -> bool:
    number = isinstance(v, (int, float)) and not isinstance(v, bool)
    return v is None or (number and v == 0) or v == "" or v == []


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def _currency(text) -> str:
    v = _loads(text)
    if isinstance(v, list):
        v = v[0] if v else None
    return v if isinstance(v, str) and v != "" else "EUR"


def expected_amounts(notices: pd.DataFrame) -> dict:
    kept = notices[notices.publication_number.str.strip() != ""]
    first = kept.sort_values("arrival").groupby("publication_number", sort=False).head(1)
    out = {}
    for r in first.itertuples():
        candidates = ((r.total_value, r.total_value_cur, False), (r.result_value_notice, r.result_value_cur_notice, False),
                      (r.estimated_value_lot, r.estimated_value_cur_lot, True))
        amount = currency = None
        for text, cur, is_lots in candidates:
            v = _loads(text)
            if _absent(v):
                continue
            if is_lots and isinstance(v, list):
                nums = [_number(x) for x in v if not _absent(x)]
                amount = None if any(n is None for n in nums) else sum(nums)
            else:
                amount = _number(v[0] if isinstance(v, list) else v)
            currency = _currency(cur)
            break
        if amount is not None and math.isfinite(amount) and amount > 0:
            out[r.publication_number] = (Decimal(repr(amount)).quantize(CENT, ROUND_HALF_UP), currency)
    return out


def expected_euros(amounts: dict) -> dict:
    rates = {"EUR": 1.0, **rules.EUR_RATES}
    return {k: (a / Decimal(str(rates[c]))).quantize(CENT, ROUND_HALF_UP)
            for k, (a, c) in amounts.items() if c in rates}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_amounts_and_euros_match_plain_python(spark, data_root, data_set):
    root = os.path.join(data_root, data_set)
    want = expected_amounts(pd.read_parquet(os.path.join(root, "ted_notices.parquet")))
    got = {r.notice_id: (r.amount, r.currency) for r in report.resolve_ted_values(spark, root).collect()}
    assert got == want
    euros = {r.notice_id: r.value_eur for r in report.convert_ted_to_eur(spark, root).collect()}
    assert euros == expected_euros(want)


def test_built_notices_with_odd_values(spark):
    # Made-up notices covering each candidate rule.
    rows = [
        ("n1", "0", "EUR", "[\"12.5\"]", "[\"PLN\"]", None, None, 1),
        ("n2", None, None, None, None, "[100, null, \"\"]", "\"SEK\"", 2),
        ("n3", None, None, None, None, "[100, \"x\"]", None, 3),
        ("n4", "\"0\"", None, "5", None, None, None, 4),
        ("n5", "-3", None, None, None, None, None, 5),
        ("n6", "1d", None, None, None, None, None, 6),
        ("n7", "2.675", "[\"USD\"]", None, None, None, None, 7),
        ("n1", "999", None, None, None, None, None, 8),
        ("  ", "5", None, None, None, None, None, 9),
    ]
    cols = ["publication_number", "total_value", "total_value_cur", "result_value_notice",
            "result_value_cur_notice", "estimated_value_lot", "estimated_value_cur_lot", "arrival"]
    pdf = pd.DataFrame(rows, columns=cols)
    df = spark.createDataFrame(pdf, ", ".join(f"{c} string" if c != "arrival" else "arrival bigint" for c in cols))
    from licita.operators import ted

    got = {r.publication_number: (r.amount, r.currency)
           for r in ted.resolve_values(ted.dedupe_notices(df)).where("amount is not null").collect()}
    assert got == expected_amounts(pdf)
    assert got["n1"] == (Decimal("12.50"), "PLN") and got["n2"] == (Decimal("100.00"), "SEK")
    assert "n3" not in got and "n4" not in got and got["n7"] == (Decimal("2.68"), "USD")
