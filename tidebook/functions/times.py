"""Timestamp helpers. All timestamps are UTC values of type ``timestamp_ntz``.

Spark's formatting and difference functions use the session time zone, so they are avoided here:
no expression in this module depends on the session time zone or the locale.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_STRICT_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"
_LENIENT_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:T{_TIME_PATTERN}Z| {_TIME_PATTERN})\z"
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal for a naive UTC datetime."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def start_of_hour(ts: Column) -> Column:
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero
    )


def epoch_seconds(ts: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (ts - timestamp(datetime(1970, 1, 1))).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return F.floor((end - start).cast("bigint") / 3600)


def is_weekend(ts: Column) -> Column:
    """Return 1 on Saturday and Sunday, otherwise 0."""
    return (F.weekday(ts) >= DAY_NAMES.index("Saturday")).cast("int")


def day_name(day_of_week: Column) -> Column:
    """Return the English name of a weekday, where Monday is 0."""
    return F.lit(DAY_NAMES)[day_of_week]


def parse_timestamp(
    text: Column, strict: bool = True, pattern: str | None = None
) -> Column:
    """Parse a timestamp string, returning null for invalid input.

    Strict mode accepts only ``YYYY-MM-DDTHH:MM:SSZ``. Otherwise surrounding spaces are trimmed and
    ``YYYY-MM-DD HH:MM:SS`` is accepted too. A Spark datetime ``pattern`` overrides both formats.
    """
    if not strict:
        text = F.trim(text)
    if pattern:
        # The JSON reader is Spark's only pattern parser that neither raises nor applies a time zone.
        parsed = F.from_json(
            F.to_json(F.array(text)),
            "array<timestamp_ntz>",
            {"timestampNTZFormat": pattern},
        )
        return F.get(parsed, 0)
    well_formed = text.rlike(
        _STRICT_TIMESTAMP_PATTERN if strict else _LENIENT_TIMESTAMP_PATTERN
    )
    return F.when(well_formed, F.substring(text, 1, 19).try_cast("timestamp_ntz"))
