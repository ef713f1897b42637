"""Column functions: built-in Spark expressions for cleaning and decoding feed values.

Each function maps Columns to a Column, so it composes inside one projection
and stays inside whole-stage code generation.
"""

from licita.functions.text import (
    blank_to_null, contains_any, lookup, lower_text, parse_amount, parse_count, parse_decimal,
    python_float, round_money, strip_ws, to_local_timestamp, yes_no_flag,
)

__all__ = [
    "blank_to_null", "contains_any", "lookup", "lower_text", "parse_amount", "parse_count",
    "parse_decimal", "python_float", "round_money", "strip_ws", "to_local_timestamp", "yes_no_flag",
]
