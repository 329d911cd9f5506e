"""Read and write the Parquet tables in a data folder, each a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tidebook.functions.values import cast_or_null
from tidebook.guards import InputError
from tidebook.schemas import HOUR_PARTITION_COLUMNS, ORDERS, PRICES, Dataset
from tidebook.sources import storage

MISSING_DATA_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

# By default, Spark ignores files over a week older than the newest one, such as restored files.
UNLIMITED_FILE_AGE = "100000d"


def table_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_processed(spark, table_path(data_dir, PRICES.table), PRICES)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_processed(spark, table_path(data_dir, ORDERS.table), ORDERS)


def read_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_hubs")


def read_parquet(
    spark: SparkSession, location: str, **options: str | bool
) -> DataFrame:
    """Read a Parquet table, raising ``InputError`` if no data is found."""
    try:
        return spark.read.options(**options).parquet(location)
    except AnalysisException as error:
        if error.getCondition() in MISSING_DATA_ERRORS:
            raise InputError(f"no Parquet file found at {location}") from error
        raise


def read_processed(spark: SparkSession, location: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's processed table, tolerating looser types written by other tools.

    Mismatched columns are cast to their declared types, and a missing time column is derived
    from the hour partitions. A table that matches the declared schema is returned unchanged.
    """
    df = read_parquet(spark, location)
    stored_types = dict(df.dtypes)
    conversions = {
        name: cast_or_null(F.col(name).cast("string"), dtype)
        for name, dtype in dataset.columns.items()
        if stored_types.get(name, dtype) != dtype
    }
    if dataset.time_column not in stored_types and stored_types.keys() >= set(
        HOUR_PARTITION_COLUMNS
    ):
        parts = (F.col(name).try_cast("int") for name in HOUR_PARTITION_COLUMNS)
        conversions[dataset.time_column] = F.try_make_timestamp_ntz(
            *parts, F.lit(0), F.lit(0)
        )
    return df.withColumns(conversions) if conversions else df


def write_parquet(df: DataFrame, location: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that reads new files of any age, ``files_per_batch`` at a time."""
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a folder of incoming Parquet files, as a stream."""
    schema = read_parquet(spark, location).schema
    filesystem, path = storage.resolve(spark, location)
    if filesystem.getFileStatus(path).isFile():
        # File streams require a folder or a glob pattern, so pass a single file as a glob.
        location = storage.join(
            path.getParent().toString() or ".", "{" + path.getName() + "}"
        )
    return create_stream_reader(spark, files_per_batch).schema(schema).parquet(location)
