"""Approximate nearest neighbour search by inner product, using a sharded permutation index.

Each vector is added to the posting lists of its nearest pivots. A query reads the posting lists of
its own nearest pivots, ranks the vectors by footrule distance, and reranks the top fraction by
exact score.

Vectors are sharded by nearest pivot, and large groups of duplicates are spread across as many
shards as needed. A query is routed only to the shards of nearby pivots. The probe depth and rerank
fraction are both calibrated against a brute-force search on a sample of the queries.

Input tables have ``vec_id`` and ``embedding`` columns. A row is ignored if its id is null, or if
its vector is null, empty or zero or has a null or non-finite component. Identical rows are
deduplicated, different vectors with the same id are treated separately, and short vectors are
zero-padded.
"""

from __future__ import annotations

import io
import logging
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.guards import InputError
from tidebook.llm.frames import is_finite_nonzero
from tidebook.llm.permutations import Pivots, Shard
from tidebook.llm.routing import ShardLayout
from tidebook.operators.ordering import top_per_key
from tidebook.sources import storage
from tidebook.sources.tables import read_parquet, write_parquet
from tidebook.workers import prepare_workers
from tidebook.workspace import materialize

log = logging.getLogger(__name__)

TARGET_RECALL = 0.96
SAMPLED_QUERIES = 200
BLOCK_ROWS = 2_048

# Fraction of the allowed recall loss budgeted for unprobed shards. The rest goes to reranking.
ROUTING_MISSES = 0.25

# Approximate element limit per sample, shard or query block. Wider vectors mean fewer rows.
MAX_COMPONENTS = 1 << 22

_FOUND = {
    "query_key": "long",
    "query_id": "long",
    "depth": "long",
    "vec_id": "long",
    "score": "double",
    "share": "double",
}


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a permutation index.

    The ``pivots`` are selected from at most ``sample_rows`` vectors, but all rows are indexed. A
    longer ``prefix`` of nearest pivots improves ranking at the cost of more postings.
    """

    pivots: int = 1_024
    prefix: int = 64
    sample_rows: int = 8_192
    shard_rows: int = 8_192

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1 or self.pivots > 1 << 16:
            raise InputError("an index needs positive sizes and at most 65,536 pivots")


class PermutationIndex(NamedTuple):
    """The pivots, the shard layout, and a table of the serialized ``content`` of each ``shard``."""

    pivots: Pivots
    layout: ShardLayout
    shards: DataFrame

    @property
    def shard_count(self) -> int:
        return self.layout.shard_count


class SearchParams(NamedTuple):
    """The probe ``depth`` for routing queries, and the fraction (``share``) reranked per shard."""

    depth: int
    share: float


def write_index(
    embeddings: DataFrame, path: str, settings: IndexSettings = IndexSettings()
) -> PermutationIndex:
    """Build an index of all vectors at a new path, writing the pivots last as a commit marker."""
    spark = embeddings.sparkSession
    prepare_workers(spark)
    rows = materialize(_usable(embeddings), "vectors")
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    count, width, max_norm = rows.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    sample = _to_matrix(
        _sample(rows, settings.sample_rows, width or 1).toArrow(), width or 1
    )
    pivots = Pivots.choose(sample, max_norm or 1.0, settings.pivots, settings.prefix)
    pivots_bc = spark.sparkContext.broadcast(pivots)

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, vectors in _iter_vector_blocks(batches, pivots_bc.value):
            yield from block.append_column(
                "home", [pivots_bc.value.homes(vectors)]
            ).to_batches()

    def build_shard(group: pa.Table) -> pa.Table:
        group = group.sort_by([("vec_id", "ascending"), ("key", "ascending")])
        shard = Shard.of(
            group["vec_id"].to_numpy(), _to_matrix(group, width), pivots_bc.value
        )
        return pa.table(
            {"shard": group["shard"][:1], "content": [_serialize_arrays(shard)]}
        )

    assigned = materialize(
        rows.mapInArrow(assign_pivots, f"{rows.schema.toDDL()}, home long"), "homes"
    )
    shard_rows = _cap_row_count(settings.shard_rows, pivots.dimensions)
    layout = ShardLayout.of(assigned, len(pivots.points), shard_rows)
    by_shard = (
        layout.place(assigned)
        .repartitionById(layout.shard_count, "shard")
        .groupBy("shard")
    )
    shards = by_shard.applyInArrow(build_shard, "shard int, content binary")
    shards = write_parquet(shards, storage.join(path, "shards"))
    metadata = pa.table({"content": [_serialize_arrays([*pivots, *layout])]})
    spark.createDataFrame(metadata).write.parquet(storage.join(path, "pivots"))
    return PermutationIndex(pivots, layout, shards)


def read_index(spark: SparkSession, path: str) -> PermutationIndex:
    metadata = read_parquet(spark, storage.join(path, "pivots")).first()
    points, max_norm, prefix, sizes, shard_rows = _deserialize_arrays(metadata.content)
    pivots = Pivots(points, float(max_norm), int(prefix))
    layout = ShardLayout(sizes, int(shard_rows))
    return PermutationIndex(
        pivots, layout, read_parquet(spark, storage.join(path, "shards"))
    )


def search_index(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = TARGET_RECALL,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (starting at 1), ``vec_id`` and ``score``.
    ``score`` is the exact inner product in double precision, and ties are broken by ascending
    ``vec_id``. If a query has fewer than ``k`` candidates, all are returned. ``skip_own_id``
    excludes vectors with the same id as the query.

    The probe depth and rerank fraction are calibrated to reach ``recall`` on a sample of
    ``SAMPLED_QUERIES`` queries, so pivots that fit the data poorly increase runtime rather than
    reduce recall.
    """
    if k < 1 or not 0 < recall <= 1:
        raise InputError(
            "a search needs at least one neighbour and a recall above 0, up to 1"
        )
    prepare_workers(queries.sparkSession)
    rows = materialize(_usable(queries), "queries")
    params = _calibrate(index, rows, k, recall, skip_own_id)
    log.info("Searching %d shards with %s", index.shard_count, params)
    return _search(index, rows, k, params, skip_own_id).drop(*SearchParams._fields)


def _calibrate(
    index: PermutationIndex, rows: DataFrame, k: int, recall: float, skip_own_id: bool
) -> SearchParams:
    """Return search parameters that reach the target ``recall`` on a sample of the queries."""
    brute_force = SearchParams(len(index.pivots.points), 1.0)
    sample = _sample(rows, SAMPLED_QUERIES, index.pivots.dimensions)
    required = (
        _search(index, sample, k, brute_force, skip_own_id)
        .select(*SearchParams._fields)
        .toArrow()
    )
    if not len(required):
        return brute_force
    depths, fractions = (column.to_numpy() for column in required.columns)
    depth = int(np.quantile(depths, 1 - (1 - recall) * ROUTING_MISSES, method="higher"))
    fraction = np.quantile(
        np.where(depths <= depth, fractions, 1.0), recall, method="higher"
    )
    return SearchParams(depth, float(fraction))


def _visits(index: PermutationIndex, rows: DataFrame, k: int, depth: int) -> DataFrame:
    """Route queries to shards, emitting one ``content`` row per query block and target shard."""
    routing_bc = rows.sparkSession.sparkContext.broadcast((index.pivots, index.layout))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, layout = routing_bc.value
        for block, vectors in _iter_vector_blocks(batches, pivots):
            keys = block["key"].to_numpy()
            ids = block["vec_id"].to_numpy()
            columns = keys, ids, vectors, pivots.of_queries(vectors)
            for shard, query_idx, depths in layout.route(
                pivots.distances(vectors), depth, k + 1
            ):
                content = _serialize_arrays(
                    [*(column[query_idx] for column in columns), depths]
                )
                yield pa.record_batch(
                    {"shard": pa.array([shard], "int32"), "content": [content]}
                )

    searchable = rows if len(index.pivots.points) else rows.limit(0)
    return searchable.mapInArrow(route_queries, "shard int, content binary")


def _search(
    index: PermutationIndex,
    rows: DataFrame,
    k: int,
    params: SearchParams,
    skip_own_id: bool,
) -> DataFrame:
    """Return the top neighbours, each with the minimum ``depth`` and ``share`` to retrieve it."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = shard = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if not row["is_visit"]:
                shard_id, shard = row["shard"], Shard(
                    *_deserialize_arrays(row["content"])
                )
            elif row["shard"] == shard_id:
                keys, ids, vectors, pivot_orders, depths = _deserialize_arrays(
                    row["content"]
                )
                hits = [
                    shard.search(
                        query_id if skip_own_id else None,
                        vector,
                        order,
                        k,
                        params.share,
                    )
                    for query_id, vector, order in zip(ids, vectors, pivot_orders)
                ]
                hit_counts = [len(scores) for _, scores, _ in hits]
                query_cols = np.repeat([keys, ids, depths], hit_counts, axis=1)
                yield pa.record_batch(
                    [*query_cols, *map(np.concatenate, zip(*hits))], list(_FOUND)
                )

    # Shards are small but compute-heavy, so each gets its own partition. The sort places each
    # shard's row before the queries routed to it.
    partial_top_k = (
        index.shards.withColumn("is_visit", F.lit(False))
        .unionByName(
            _visits(index, rows, k, params.depth).withColumn("is_visit", F.lit(True))
        )
        .repartitionById(index.shard_count, "shard")
        .sortWithinPartitions("shard", "is_visit")
        .mapInArrow(search_partition, ", ".join(map(" ".join, _FOUND.items())))
    )
    top_k = top_per_key(
        partial_top_k, ["query_key"], [F.desc("score"), F.asc("vec_id")], k
    )
    rank = F.col("position").alias("rank")
    return top_k.select("query_id", rank, "vec_id", "score", *SearchParams._fields)


def _usable(embeddings: DataFrame) -> DataFrame:
    """Drop invalid and duplicate rows, and add a pseudorandom hash ``key``."""
    is_float = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    return (
        embeddings.select(
            F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")
        )
        .where(F.isnotnull("vec_id") & is_finite_nonzero(F.col("embedding")))
        .distinct()
        .withColumn("key", F.xxhash64("vec_id", "embedding"))
    )


def _sample(rows: DataFrame, max_rows: int, width: int) -> DataFrame:
    return rows.orderBy("key").limit(_cap_row_count(max_rows, width))


def _cap_row_count(max_rows: int, width: int) -> int:
    return max(1, min(max_rows, MAX_COMPONENTS // width))


def _iter_vector_blocks(
    batches: Iterator[pa.RecordBatch], pivots: Pivots
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield blocks of rows and their vectors, small enough to compare with all pivots at once."""
    block_size = _cap_row_count(BLOCK_ROWS, max(pivots.points.shape))
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block = pa.table(batch.slice(start, block_size))
            yield block, _to_matrix(block, pivots.dimensions)


def _to_matrix(rows: pa.Table, width: int) -> np.ndarray:
    """Convert embeddings to a matrix, zero-padded or truncated to ``width`` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    vectors = pc.list_slice(rows["embedding"].combine_chunks(), 0, width)
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _serialize_arrays(arrays: Sequence[np.ndarray | float]) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def _deserialize_arrays(content: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(content)) as arrays:
        return list(arrays.values())
