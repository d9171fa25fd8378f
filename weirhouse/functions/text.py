"""Strict parsing and splitting of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_strict_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign; return null for other input or on overflow.

    A plain cast would also accept surrounding whitespace.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast(data_type))


def parse_strict_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal with no whitespace; return null if it is invalid or would need rounding."""
    value = text.try_cast(f"decimal({precision},{scale})")
    is_fixed_point = text.rlike(rf"\A[+-]?[0-9]++(?:\.[0-9]{{1,{scale}}}+0*+)?\z")
    has_exponent = text.rlike(r"\A[+-]?[0-9]++(?:\.[0-9]++)?[eE][+-]?[0-9]{1,3}\z")
    is_exact = text.try_cast(f"decimal(38,{38 - precision + scale})") == value
    return F.when(is_fixed_point | has_exponent & is_exact, value)


def words(text: Column | str) -> Column:
    """Split text on spaces and line breaks, dropping empty tokens."""
    return F.array_remove(F.split(text, "[ \n\r]"), "")


def folder_name(name: Column) -> Column:
    """Sanitize a partition value, mapping names that are unsafe for a directory to ``-``."""
    return F.when(name.rlike(r"\A\w{1,128}\z"), name).otherwise("-")
