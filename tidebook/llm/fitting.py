"""Shared text classifier utilities: bounded sampling, sparse matrix products and an optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.frames import select_id_and_text, materialize_lookup
from tidebook.operators.ordering import uniform_draw
from tidebook.workspace import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: at most ``rows`` labelled documents and ``text_bytes`` of text."""

    rows: int = 6_000
    text_bytes: int = 24 << 20
    seed: int = 42


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    @property
    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def count_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> SparseMatrix:
    """Build a sparse matrix of occurrence counts, with one entry per distinct (row, column)."""
    packed_coords, counts = np.unique(
        rows.astype(np.int64) << 32 | columns, return_counts=True
    )
    return SparseMatrix(
        (packed_coords >> 32).astype(np.int32),
        packed_coords.astype(np.int32),
        counts,
        shape,
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Return a roughly class-balanced sample of untruncated texts and their integer labels.

    Null ids and labels are dropped. Duplicate ids are reduced to their maximum label and maximum
    text in sort order. The sample depends on the ids and the seed, not on the partitioning.
    """
    docs = select_id_and_text(docs)
    doc_labels = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label_column).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = docs.select("doc_id").join(
        materialize_lookup(doc_labels, "labels"), "doc_id"
    )
    doc_labels = materialize(matched_labels.distinct(), "labelled")
    sampled_labels = (
        doc_labels.join(
            materialize_lookup(doc_labels.groupBy("label").count(), "label-counts"),
            "label",
        )
        .withColumn("turn", uniform_draw(limits.seed, "doc_id") * F.col("count"))
        .orderBy("turn", "doc_id")
        .limit(limits.rows)
    )
    texts = (
        docs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "turn")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
    )
    texts = materialize(texts, "sample")

    remaining_bytes = limits.text_bytes
    selected_ids = []
    for _, doc_id, num_bytes in sorted(
        texts.select("turn", "doc_id", F.octet_length("text")).collect()
    ):
        if num_bytes <= remaining_bytes:
            remaining_bytes -= num_bytes
            selected_ids.append(doc_id)
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    sample = texts.join(F.broadcast(selected_df), "doc_id").toArrow().sort_by("doc_id")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def minimise(
    gradient_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    learning_rates: Sequence[np.ndarray | float],
    steps: int,
) -> list[np.ndarray]:
    """Run full-batch Adam over several parameter arrays, each with its own learning rate."""
    params = [np.array(param, float) for param in initial_params]
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1):
        state = zip(
            params, gradient_fn(*params), first_moments, second_moments, learning_rates
        )
        for param, grad, m, v, lr in state:
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-12)
    return params


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
