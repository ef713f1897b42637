"""Decoding JSON text whose shape varies: scalar, list or object.

Feeds land values that may be a string, a number, a list of either or an
object.  The helpers parse once to a VARIANT and branch on its type, which
tells the number 0 from the string "0"; language maps are parsed to an
ordered map so that the document's own key order survives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from licita.functions.text import col


def variant(c: Column | str) -> Column:
    """JSON text as a VARIANT; invalid JSON gives null."""
    return F.try_parse_json(col(c))


def vtype(v: Column) -> Column:
    """Upper-case type name of a variant: STRING, BIGINT, DECIMAL(..), ARRAY<..>, OBJECT<..>, VOID."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return vtype(v) == "STRING"


def is_array(v: Column) -> Column:
    return vtype(v).startswith("ARRAY")


def is_object(v: Column) -> Column:
    return vtype(v).startswith("OBJECT")


def is_number(v: Column) -> Column:
    t = vtype(v)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def as_string(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "string")


def string_or_list(c: Column | str, sep: str) -> Column:
    """A JSON string as is, or a JSON list of strings joined by ``sep``; other shapes null."""
    v = variant(c)
    return (F.when(is_string(v), as_string(v))
            .when(is_array(v), F.array_join(F.try_variant_get(v, "$", "array<string>"), sep)))


def strings(c: Column | str) -> Column:
    """A JSON string as a list of one, or a JSON list of strings; other shapes null."""
    v = variant(c)
    return (F.when(is_string(v), F.array(as_string(v)))
            .when(is_array(v), F.try_variant_get(v, "$", "array<string>")))


def scalar_or_list(c: Column | str, sep: str) -> Column:
    """A JSON scalar as text, or a list's elements as text joined by ``sep``; objects null."""
    v = variant(c)
    return (F.when(is_array(v), F.array_join(F.try_variant_get(v, "$", "array<string>"), sep))
            .when(~is_object(v) & (vtype(v) != "VOID"), as_string(v)))


def language_map(c: Column | str) -> Column:
    """A language map's JSON text as an ordered map of code to value; invalid text gives null."""
    return F.from_json(col(c), "map<string,variant>")


def pick_language_in(m: Column, preference: Sequence[str]) -> Column:
    """Display text of an already parsed language map (see ``pick_language``)."""
    keys = F.map_keys(m)
    chosen = F.coalesce(*[F.when(F.array_contains(keys, k), F.lit(k)) for k in preference],
                        F.get(keys, 0))
    val = F.try_element_at(m, chosen)
    text = (F.when(is_array(val), F.array_join(F.try_variant_get(val, "$", "array<string>"), "; "))
            .otherwise(as_string(val)))
    return F.coalesce(text, F.lit(""))


def pick_language(c: Column | str, preference: Sequence[str]) -> Column:
    """Display text of a language map {code: text or [texts]}.

    The first preferred key present wins, else the first key in document
    order.  A list is joined by '; '.  Null, invalid JSON, a non-object or an
    empty object gives ''.  A caller needing several things from one map
    parses it once with ``language_map`` and uses ``pick_language_in``.
    """
    return pick_language_in(language_map(c), preference)
