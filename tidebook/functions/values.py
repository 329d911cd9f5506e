"""Null and NaN handling, and lenient casts from raw strings to typed values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"


def double(value: float | None) -> Column:
    """Return a literal of type double, even when the value is ``None``."""
    return F.lit(value).cast("double")


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, but here it means "missing"."""
    return F.nanvl(column, double(None))


def has_value(column: str) -> Column:
    """Return true where a floating-point column is neither null nor NaN."""
    return F.isnotnull(column) & ~F.isnan(column)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: nan_to_null(name) for name in float_cols})


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new, expensive columns that are evaluated once per row, at this point in the plan.

    The optimizer inlines a regular column's expression into every filter on it and pushes those
    filters down towards the scan. It does neither with the output of a generator.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def to_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an integer, truncating any fraction. Casting via decimal keeps 64-bit ids exact."""
    return F.coalesce(
        text.try_cast(sql_type), text.try_cast("decimal(38,18)").try_cast(sql_type)
    )


def to_double(text: Column) -> Column:
    """Parse a finite double. Java-specific literals, such as ``1d`` or ``0x1p3``, become null."""
    number = text.try_cast("double")
    return F.when((F.abs(number) < math.inf) & ~text.rlike("[dDfFxX]"), number)


def to_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` only; a plain cast would also accept ``1``, ``y`` and so on."""
    trimmed = strip(text)
    return F.when(trimmed == "true", True).when(trimmed == "false", False)


def cast_or_null(text: Column, sql_type: str) -> Column:
    """Cast a raw string to ``sql_type``, returning null if the cast fails."""
    if sql_type in ("bigint", "int"):
        return to_integer(text, sql_type)
    if sql_type == "double":
        return to_double(text)
    if sql_type == "boolean":
        return to_boolean(text)
    return text.try_cast(sql_type)
