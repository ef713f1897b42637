"""Text cleaning, typed parsing and code lookups as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# four ASCII information separators.
_WS = "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

MONEY = "decimal(18,2)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (``trim`` alone keeps tabs and no-break spaces)."""
    return F.trim(col(c), F.lit(_WS))


def blank_to_null(c: Column | str, extra: Iterable[str] = ("NaN", "NaT")) -> Column:
    """Stripped text; blank and the given placeholder words become null."""
    s = strip_ws(c)
    return F.when((s == "") | s.isin(*extra), F.lit(None).cast("string")).otherwise(s)


def parse_decimal(c: Column | str, dtype: str = MONEY, comma_as_point: bool = True) -> Column:
    """Stripped text as a decimal; every comma read as a point; not a number gives null.

    '12,5' is 12.50 and '1.234,56' is null, as the feeds' own loaders read them.
    """
    s = blank_to_null(c)
    if comma_as_point:
        s = F.regexp_replace(s, ",", ".")
    return s.try_cast(dtype)


def parse_count(c: Column | str) -> Column:
    """A number truncated toward zero ('3.7' is 3); anything else null."""
    return blank_to_null(c).try_cast("decimal(38,10)").try_cast("int")


# Python float() syntax: digits with optional underscores, optional fraction and
# exponent, or nan / inf / infinity; surrounding white space allowed.
_PY_FLOAT = (
    r"(?i)^\s*[+-]?(?:(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:e[+-]?\d(?:_?\d)*)?"
    r"|nan|inf|infinity)\s*$"
)


def python_float(c: Column | str) -> Column:
    """Text read as a double the way Python's float() reads it; other text null.

    Spark's own cast also accepts suffixes such as '1d', which Python rejects.
    """
    s = col(c)
    return F.when(s.rlike(_PY_FLOAT), F.regexp_replace(F.trim(s), "_", "").try_cast("double"))


def parse_amount(c: Column | str) -> Column:
    """Stripped text as a money decimal, without comma rewriting."""
    return blank_to_null(c).try_cast(MONEY)


def round_money(c: Column | str, dtype: str = MONEY) -> Column:
    """A double rounded half up to 2 places as a decimal; NaN, infinities and overflow give null."""
    x = col(c)
    return F.when(~F.isnan(x), F.round(x, 2)).try_cast(dtype)


def to_local_timestamp(c: Column | str) -> Column:
    """First 19 characters of an ISO text as local wall-clock time; the offset is ignored.

    A date alone is midnight; unparsable text is null.
    """
    return F.substring(strip_ws(c), 1, 19).try_cast("timestamp_ntz")


def yes_no_flag(c: Column | str, yes: str = "SÍ", no: str = "NO") -> Column:
    """Exact yes/no label to a boolean; anything else null."""
    s = strip_ws(c)
    return F.when(s == yes, F.lit(True)).when(s == no, F.lit(False))


def lookup(mapping: Mapping, c: Column | str) -> Column:
    """Exact lookup in a literal map; a miss or null key gives null.

    Catalyst folds the literal map into a constant, so this is a hash probe per
    row with no join.
    """
    items = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*items), col(c))


def lower_text(c: Column | str) -> Column:
    return F.lower(col(c))


def contains_any(c: Column | str, words: Iterable[str]) -> Column:
    """True when the text contains any of the words (case-sensitive); null text gives false."""
    x = col(c)
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(x.contains(w), F.lit(False))
    return cond
