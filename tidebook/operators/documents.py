"""Parse raw documents into typed records: validation, casting and schema discovery.

Each document is accepted or rejected as a whole. It must be in a valid hour partition folder and be
a JSON array of objects or, where the dataset allows it, an object with that array under ``items``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions import bodies, paths
from tidebook.functions.values import with_columns_computed_once, cast_or_null
from tidebook.operators.suspects import SuspectFiles
from tidebook.schemas import Dataset
from tidebook.workspace import spread

# JSON types keyed by the first character of a value, after string values have been blanked.
_JSON_TYPES_BY_PREFIX = {
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}

# Matches file names that Spark treats as neither hidden nor compressed.
_PLAIN_FILENAME_PATTERN = r"/[A-Za-z0-9][\w.-]*\.json\z"


def parse_document_records(
    dataset: Dataset, element_type: str = bodies.ANY_OBJECT, body: Column | None = None
) -> Column:
    """Parse a document's records, returning null if its body lacks the expected structure.

    If a record has duplicate keys, the last value is kept.
    """
    body = F.col("body") if body is None else body
    items = bodies.parse_items(
        body, element_type, F.col("bundled") | dataset.allows_wrapper
    )
    return (
        F.transform(items, bodies.last_of_each_key)
        if element_type == bodies.ALL_FIELDS
        else items
    )


def get_valid_documents(documents_df: DataFrame, dataset: Dataset) -> DataFrame:
    return (
        _with_validity_flag(spread(documents_df), dataset)
        .where("_usable")
        .drop("_usable")
    )


def get_rejected_documents(documents_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return invalid documents with their raw body and the first matching rejection reason."""
    body = F.col("body")
    reason = (
        F.when(F.isnull("capture_hour"), "bad_folder")
        .when(body == "", "empty")
        .when(~bodies.is_json(body), "bad_json")
        .otherwise("bad_shape")
    )
    rejected_df = _with_validity_flag(documents_df, dataset).where(~F.col("_usable"))
    return rejected_df.select(
        "file_path",
        reason.alias("reason"),
        F.octet_length(body).cast("bigint").alias("body_bytes"),
        body,
    )


def cast_fields(
    record: Column, dataset: Dataset, fields: Sequence[str]
) -> list[Column]:
    """Cast a record's string fields to their declared types."""
    return [
        cast_or_null(record[name], dataset.fields[name]).alias(name) for name in fields
    ]


def records(
    documents_df: DataFrame,
    dataset: Dataset,
    fields: Sequence[str] | None = None,
    suspects: SuspectFiles | None = None,
) -> DataFrame:
    """Explode valid documents into one typed row per record, with its source file and hour.

    Values are read as strings and cast individually, so a bad value nulls only that field. If
    ``fields`` is given, only those are parsed. Otherwise, undeclared fields go to ``extra_fields``
    if the dataset has that column. The same pass tracks files with invalid documents in
    ``suspects``.
    """
    keep_extra_fields = fields is None and "extra_fields" in dataset.added_columns
    fields = list(fields or dataset.fields)
    element_type = (
        bodies.ALL_FIELDS if keep_extra_fields else bodies.string_struct_type(fields)
    )
    lineage = _lineage_columns(dataset)
    has_capture_hour = F.isnotnull("capture_hour")
    items = parse_document_records(dataset, element_type)
    if suspects is not None:
        parsed_df = documents_df.withColumn("_items", F.when(has_capture_hour, items))
        documents_df = suspects.watch(parsed_df, F.isnull("_items"))
        items = F.col("_items")
    with_lineage_df = documents_df.where(has_capture_hour).withColumns(lineage)
    exploded_df = with_lineage_df.select(*lineage, F.explode(items).alias("record"))
    columns = cast_fields(F.col("record"), dataset, fields)
    if keep_extra_fields:
        extra_fields = F.map_filter("record", lambda name, _: ~name.isin(fields))
        columns.append(extra_fields.alias("extra_fields"))
    return exploded_df.select(*columns, *lineage)


def records_per_hour(documents_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the ``record_count`` for each ``capture_hour`` that has records."""
    return (
        documents_df.where(F.isnotnull("capture_hour"))
        .groupBy("capture_hour")
        .agg(F.sum(F.array_size(parse_document_records(dataset))).alias("record_count"))
        .where(F.col("record_count") > 0)
    )


def profile_files(documents_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Profile each file in one parse: its ``rejected`` flag, ``records`` count and ``fields``.

    A field is listed if it is non-null in at least one record. A file is ``plain`` if Spark's JSON
    reader would return the same records for it when loading its folder.
    """

    def get_non_null_keys(record: Column) -> Column:
        return F.map_keys(F.map_filter(record, lambda _, value: value.isNotNull()))

    parsed_items = F.when(
        F.isnotnull("capture_hour"), parse_document_records(dataset, bodies.ALL_FIELDS)
    )
    items = F.col("items")
    has_plain_name = F.col("file_path").rlike(_PLAIN_FILENAME_PATTERN)
    fields = F.array_distinct(F.flatten(F.transform(items, get_non_null_keys)))
    is_plain = (
        items.isNotNull() & has_plain_name & bodies.is_single_line_array(F.col("body"))
    )
    return (
        with_columns_computed_once(spread(documents_df), items=parsed_items)
        .groupBy("file_path", "capture_hour")
        .agg(
            F.bool_or(items.isNull()).alias("rejected"),
            F.zeroifnull(F.sum(F.array_size(items))).alias("records"),
            F.array_distinct(F.flatten(F.collect_set(fields))).alias("fields"),
            F.every(is_plain).alias("plain"),
        )
    )


def field_profile(documents_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Profile each field's non-null values: JSON type, counts, and first and last hour seen."""
    items = parse_document_records(
        dataset, bodies.ALL_FIELDS, bodies.blank_string_values(F.col("body"))
    )
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES_BY_PREFIX)), F.lit(list(_JSON_TYPES_BY_PREFIX.values()))
    )
    inferred_type = F.coalesce(
        F.try_element_at(type_map, F.substring("value", 1, 1)), F.lit("number")
    )
    json_type, count = F.col("kind"), F.col("count")
    return (
        get_valid_documents(documents_df, dataset)
        .select("capture_hour", F.explode(items).alias("record"))
        .select("capture_hour", F.explode("record").alias("field_name", "value"))
        .where(F.isnotnull("value"))
        .groupBy("field_name", "capture_hour", inferred_type.alias("kind"))
        .count()
        .groupBy("field_name")
        .agg(
            F.when(F.min(json_type) == F.max(json_type), F.min(json_type))
            .otherwise("mixed")
            .alias("value_kind"),
            F.sum(count).alias("record_count"),
            F.sum(F.when(json_type == "string", count).otherwise(0)).alias(
                "string_count"
            ),
            F.min("capture_hour").alias("first_hour"),
            F.max("capture_hour").alias("last_hour"),
        )
    )


def folder_listing(files_df: DataFrame) -> DataFrame:
    """Return the file count, total size and latest landing time of each ``hour=`` folder."""
    folder = F.col("folder")
    return (
        files_df.withColumn("folder", paths.parent_folder(F.col("file_path")))
        .where(folder.contains("hour="))
        .groupBy(folder)
        .agg(
            paths.hour_of_folder(folder).alias("capture_hour"),
            F.count("*").alias("file_count"),
            F.sum("size").alias("total_bytes"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def _with_validity_flag(documents_df: DataFrame, dataset: Dataset) -> DataFrame:
    is_valid = F.isnotnull("capture_hour") & parse_document_records(dataset).isNotNull()
    return with_columns_computed_once(documents_df, _usable=is_valid)


def _lineage_columns(dataset: Dataset) -> dict[str, Column]:
    """Return the dataset's lineage columns, which are computed per document, not per record."""
    path = F.col("file_path")
    region_from_body = F.get_json_object("body", "$.region_id").try_cast("bigint")
    region_from_path = paths.region_of_file(path, dataset.unnumbered_files)
    region = F.when(F.col("bundled"), region_from_body).otherwise(region_from_path)
    lineage = {
        dataset.time_column: F.col("capture_hour"),
        "file_path": path,
        "source_path": paths.parent_folder(path),
        "region_id": region,
    }
    return {name: column for name, column in lineage.items() if name in dataset.columns}
