"""Input validation that makes a job fail fast with a descriptive error."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row


class InputError(ValueError):
    """Raised when a job's input is missing, empty or has an unexpected schema or size."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return ``df``, or raise :class:`InputError` if any of ``columns`` is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(f"{input_name} lacks the column(s) {', '.join(missing)}")
    return df


def validate_input(df: DataFrame, columns: Iterable[str], input_name: str) -> DataFrame:
    """Return ``df``, or raise :class:`InputError` if it is empty or lacks any of ``columns``."""
    if require_columns(df, columns, input_name).isEmpty():
        raise InputError(f"{input_name} is empty")
    return df


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(f"expected at most {limit} {description}")
    return rows
