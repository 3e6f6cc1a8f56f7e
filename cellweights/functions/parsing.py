"""Strict parsing of text fields into declared types, as column expressions.

A field parses as ``int`` when it is a decimal integer (optional sign, digits only)
within 32 bits, as ``bigint`` within 64 bits, and as ``double`` when it is a decimal
number with an optional fraction and exponent.  Anything else (spaces, ``NaN``, hex,
thousands separators) does not parse.  An empty field is a missing value and always
parses, as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field patterns; \z anchors at the very end, so a trailing line break never passes.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def empty_to_null(field: Column) -> Column:
    """An empty field is NULL."""
    return F.when(field == F.lit(""), F.lit(None).cast("string")).otherwise(field)


def parses_as(field: Column, type_name: str) -> Column:
    """TRUE when a non-NULL ``field`` parses as ``type_name``; NULL for a NULL field."""
    if type_name == "string":
        return F.when(field.isNotNull(), F.lit(True))
    if type_name in ("int", "bigint"):
        as_long = field.try_cast("bigint")
        ok = field.rlike(INT_PATTERN) & as_long.isNotNull()
        if type_name == "int":
            ok = ok & as_long.between(-2147483648, 2147483647)
        return F.when(field.isNotNull(), ok)
    if type_name == "double":
        return F.when(field.isNotNull(), field.rlike(DOUBLE_PATTERN))
    raise ValueError(f"unknown type {type_name!r}")


def parse_as(field: Column, type_name: str) -> Column:
    """Value of ``field`` in ``type_name``; NULL when it is NULL or does not parse."""
    if type_name == "string":
        return field
    return F.when(parses_as(field, type_name), field.try_cast(type_name))
