"""Reconcile raw records against table rows by comparing them as multisets for each hour.

Duplicates are counted, NaN is treated as null, and comparison is null-safe. Both sides are counted
in a single aggregation rather than joined, so heavily duplicated records are partially aggregated
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.values import replace_nan_with_null
from tidebook.operators.joins import union_labelled

COUNT_COLUMNS = ("raw_rows", "table_rows", "missing_rows", "extra_rows")


def tally(
    raw_df: DataFrame, table_df: DataFrame, raw_hours: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` per ``capture_hour`` and missing ``record``.

    Records that are not missing are grouped under a null ``record``.

    ``raw_hours`` must be materialized, with one row per hour that may have raw records. Table rows
    from other hours (the majority, once raw files expire) are counted but not compared.
    """
    comparable_hours = raw_hours.select("capture_hour", F.lit(True).alias("comparable"))
    table_df = table_df.join(comparable_hours, "capture_hour", "left").select(
        "capture_hour",
        *(F.when(F.col("comparable"), F.col(name)).alias(name) for name in columns),
    )
    sides = {"raw": raw_df.select("capture_hour", *columns), "table": table_df}
    count_diff = F.col("raw_rows") - F.col("table_rows")
    return (
        replace_nan_with_null(union_labelled("side", sides))
        .groupBy("capture_hour", *columns)
        .agg(
            *(F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in sides)
        )
        .withColumn("missing_rows", F.greatest(count_diff, F.lit(0)))
        .withColumn("extra_rows", F.greatest(-count_diff, F.lit(0)))
        .groupBy(
            "capture_hour", F.when(count_diff > 0, F.struct(*columns)).alias("record")
        )
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )


def missing_records(record_counts: DataFrame) -> DataFrame:
    """Return the records missing from the table, with their capture hour and missing row count."""
    return record_counts.where("missing_rows > 0").select(
        "capture_hour", "record.*", "missing_rows"
    )


def hour_statuses(record_counts: DataFrame) -> DataFrame:
    """Return the ``COUNT_COLUMNS`` totals and load ``status`` for each hour.

    The status is ``no_raw`` if the hour has no raw records and ``loaded`` if none are missing.
    Otherwise it is ``skipped`` if the hour precedes the table's latest hour, so a resumed load
    will not revisit it, or ``pending`` if the next load will pick it up.
    """
    hour = F.col("capture_hour")
    high_watermark = record_counts.where("table_rows > 0").agg(F.max(hour)).scalar()
    status = (
        F.when(F.col("raw_rows") == 0, "no_raw")
        .when(F.col("missing_rows") == 0, "loaded")
        .when(hour < high_watermark, "skipped")
        .otherwise("pending")
    )
    hourly_counts = record_counts.groupBy(hour).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    return hourly_counts.withColumn("status", status)
