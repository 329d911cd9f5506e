"""Data profiling: table size, missing values, duplicates, summary statistics and captures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType

from tidebook.functions.stats import QUARTILES
from tidebook.functions.times import epoch_seconds, hours_between
from tidebook.functions.values import double, replace_nan_with_null
from tidebook.operators.joins import attach_group_stats
from tidebook.operators.ordering import nulls_last, sortable_columns, top_rows
from tidebook.operators.quantiles import column_quantiles
from tidebook.workspace import materialize


def content_columns(df: DataFrame) -> list[str]:
    """Return all column names except ``seq``, which only records the load order."""
    return [name for name in df.columns if name != "seq"]


def shape(df: DataFrame, time_column: str) -> DataFrame:
    """Return one row with the row count, column count, and first and last capture times."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(content_columns(df))).alias("column_count"),
        F.min(time_column).alias("first_capture"),
        F.max(time_column).alias("last_capture"),
    )


def first_rows(df: DataFrame, time_column: str, limit: int) -> DataFrame:
    """Return the earliest rows, breaking ties by the other columns from left to right."""
    tie_breakers = [name for name in sortable_columns(df) if name != time_column]
    return top_rows(
        replace_nan_with_null(df), nulls_last([time_column, *tie_breakers]), limit
    )


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: how many rows differ in content, and how many only repeat another."""
    row_counts = (
        replace_nan_with_null(df)
        .groupBy(*content_columns(df))
        .agg(F.count("*").alias("_copies"))
    )
    return row_counts.agg(
        F.count("*").alias("distinct_rows"),
        F.zeroifnull(F.sum(F.col("_copies") - 1)).alias("duplicate_rows"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Compute the count and percentage of null or NaN values per column in a single scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("missing_count"),
        )
        for name in df.columns
    ]
    return (
        replace_nan_with_null(df)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
        .withColumn(
            "missing_pct", F.try_divide(F.col("missing_count") * 100.0, "row_count")
        )
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute summary statistics for numeric and timestamp columns.

    Reports the count, mean, sample standard deviation, min, max and exact quartiles. Timestamps
    are converted to epoch seconds and have a null standard deviation.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    time_columns = {
        name for name, dtype in dtypes.items() if isinstance(dtype, TimestampNTZType)
    }
    if columns is None:
        numeric_columns = {
            name for name, dtype in dtypes.items() if isinstance(dtype, NumericType)
        }
        columns = [
            name
            for name in content_columns(df)
            if name in numeric_columns | time_columns
        ]

    def cast_to_double(name: str) -> Column:
        value = epoch_seconds(F.col(name)) if name in time_columns else F.col(name)
        return value.cast("double").alias(name)

    def summarize_column(name: str) -> Column:
        q1, median, q3 = map(double, quartiles[name])
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.avg(name).alias("mean"),
            (double(None) if name in time_columns else F.stddev_samp(name)).alias(
                "std"
            ),
            F.min(name).alias("min_value"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            F.max(name).alias("max_value"),
        )

    numeric_df = replace_nan_with_null(df).select(*map(cast_to_double, columns))
    quartiles = column_quantiles(numeric_df, columns, QUARTILES)
    summaries = F.array(*map(summarize_column, columns))
    return numeric_df.agg(summaries.alias("columns")).select(F.inline("columns"))


def capture_times(df: DataFrame, time_column: str) -> DataFrame:
    """Return each capture's row count, item count and hours since the previous capture."""
    capture_time = F.col("capture_time")
    capture_window = Window.orderBy(capture_time)
    return (
        df.groupBy(F.col(time_column).alias("capture_time"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("type_id").alias("item_count"),
        )
        .withColumns(
            {
                "hours_since_previous": hours_between(
                    F.lag(capture_time).over(capture_window), capture_time
                ),
                "is_latest": F.lead(capture_time).over(capture_window).isNull(),
            }
        )
    )


def with_capture_number(df: DataFrame, time_column: str) -> DataFrame:
    """Add ``capture_no``, the 1-based dense rank of each row's capture time.

    Only the distinct times, one row per captured hour, are ranked in a single partition.
    """
    captures = (
        df.groupBy(time_column)
        .agg(F.count("*").alias("_rows"))
        .withColumn("capture_no", F.row_number().over(Window.orderBy(time_column)))
    )
    numbered = attach_group_stats(
        df, materialize(captures, "calendar"), [time_column], "_rows"
    )
    return numbered.select(*df.columns, "capture_no")
