"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from licita.functions.text import blank_to_null, col


def serial_day(c: Column | str, epoch: str = "1899-12-30") -> Column:
    """Spreadsheet serial day number (a trailing '.0' allowed) to a date; 0, blank or junk null."""
    s = F.regexp_replace(blank_to_null(c), r"\.0+$", "")
    n = s.try_cast("int")
    return F.when(n != 0, F.date_add(F.lit(epoch).cast("date"), n))


def add_months_clamped(start: Column | str, months: Column | str) -> Column:
    """Calendar month arithmetic that clamps to the month end (Jan 31 + 1 month = Feb 28/29)."""
    return F.add_months(col(start), col(months))
