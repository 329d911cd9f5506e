"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.batches import slices
from tidebook.workers import prepare_workers
from tidebook.workspace import materialize

Model = TypeVar("Model")

BROADCAST_BYTES = 32 << 20


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as long and ``text`` as string, as tasks expect, plus any extra columns."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    return docs.select(doc_id.alias("doc_id"), text.alias("text"), *extra_columns)


def document_key() -> Column:
    """Build a join key that distinguishes texts sharing a ``doc_id``, including a null one."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


def is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector's elements are all non-null and finite, and at least one is nonzero."""
    # NaN sorts above infinity, so checking the min and max detects any non-finite element.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    return (
        ~F.exists(vector, lambda x: x.isNull())
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame, serialized as JSON, fits in ``BROADCAST_BYTES``."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it passes :func:`is_broadcastable`.

    Larger DataFrames use a shuffle join. Because the input is a plain scan, Spark can still split
    skewed partitions in that join.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it if it is small enough."""
    return broadcast_if_small(materialize(df, label))


def unique_column_name(df: DataFrame, name: str = "_added") -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_lookup_columns(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add or replace columns derived from the matched row.

    ``lookup_df`` must have one row per key. ``columns`` receives that row as a struct, or null if
    there is no match.
    """
    struct_name = unique_column_name(rows, "_facts")
    lookup_structs = materialize_lookup(lookup_df, "facts").select(
        F.struct("*").alias(struct_name)
    )
    joined = rows.join(lookup_structs, key == F.col(struct_name)["key"], "left")
    return joined.withColumns(dict(columns(F.col(struct_name)))).drop(struct_name)


def apply_to_text(
    spark: SparkSession,
    model: Model,
    method: Callable[[Model, pa.Array], pa.Array],
    kind: str,
) -> Column:
    """Apply a model to the ``text`` column using an Arrow UDF with return type ``kind``.

    The model is broadcast, so its size must be bounded.
    """
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def apply_model(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [method(broadcast_model.value, chunk) for chunk in slices(texts)]
        )

    return apply_model(F.col("text").cast("string"))
