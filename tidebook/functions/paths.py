"""Format and parse hourly partition paths and capture file names."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_FOLDER_FORMAT = "year=%04d/month=%02d/day=%02d/hour=%02d"
HOUR_FOLDER_GLOB = "year=*/month=*/day=*/hour=*"
TIMESTAMP_FORMAT = "%04d%02d%02d_%02d%02d%02d"

_HOUR_FOLDER_PATTERN = (
    r"(?:^|/)year=(?!0000)([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})"
)
_ORDER_FILE_PATTERN = r"(?:^|/)order_data_\d{8}_\d{6}_(\d+)"


def parent_folder(path: Column) -> Column:
    """Return the part of a path before its last slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def hour_of_folder(folder: Column) -> Column:
    """Parse a partition folder's hour; null unless its values are zero-padded and valid."""
    timestamp_str = F.regexp_replace(
        folder, rf"(?s)\A(?:.*{_HOUR_FOLDER_PATTERN}|.*)\z", "$1-$2-$3 $4:00:00"
    )
    return timestamp_str.try_cast("timestamp_ntz")


def hour_of_file(path: Column) -> Column:
    return hour_of_folder(parent_folder(path))


def format_hour_folder(hour: datetime) -> str:
    """Return the partition folder for an hour, relative to the dataset root."""
    return HOUR_FOLDER_FORMAT % hour.timetuple()[:4]


def parse_hour_folder(folder: str) -> datetime | None:
    """Parse one path from a directory listing, with the same rules as :func:`hour_of_folder`."""
    match = re.search(rf"{_HOUR_FOLDER_PATTERN}\Z", folder)
    try:
        return datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def region_of_file(path: Column, unnumbered: bool = False) -> Column:
    """Extract the region id from ``order_data_YYYYMMDD_HHMMSS_REGION.N.json``, or return null.

    With ``unnumbered``, the ``.N`` is optional.
    """
    suffix_pattern = r"(?:\.\d+)?\.json\z" if unnumbered else r"\.\d+\.json\z"
    return F.regexp_extract(path, _ORDER_FILE_PATTERN + suffix_pattern, 1).try_cast(
        "bigint"
    )


def hour_partition(ts: Column) -> dict[str, Column]:
    """Return zero-padded partition values, so that every hour has exactly one folder name."""
    return {
        "year": F.lpad(F.year(ts), 4, "0"),
        "month": F.lpad(F.month(ts), 2, "0"),
        "day": F.lpad(F.day(ts), 2, "0"),
        "hour": F.lpad(F.hour(ts), 2, "0"),
    }


def hour_folder(prefix: str, ts: Column) -> Column:
    """Return the hourly partition folder for ``ts`` under ``prefix``."""
    parts = (F.year(ts), F.month(ts), F.day(ts), F.hour(ts))
    return F.concat(F.lit(f"{prefix}/"), F.format_string(HOUR_FOLDER_FORMAT, *parts))


def format_capture_timestamp(ts: Column) -> Column:
    """Format ``ts`` as ``YYYYMMDD_HHMMSS``."""
    extractors = (F.year, F.month, F.day, F.hour, F.minute, F.second)
    return F.format_string(TIMESTAMP_FORMAT, *(extract(ts) for extract in extractors))
