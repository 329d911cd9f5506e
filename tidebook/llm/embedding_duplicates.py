"""Group near-duplicate embeddings exactly, using an int8 prefilter and full-precision verification.

Identical vectors are deduplicated first. The distinct vectors are hash-partitioned into tiles, and
each pair of tiles is multiplied in int8-quantised form, so only quantised data is replicated across
tasks. Full-precision vectors are then fetched, and similarities recomputed, only for the candidate
pairs that the error bounds cannot rule out. Tasks emit link counts and component labels, never the
pairs themselves.

There are no false negatives, but the cost is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tidebook.guards import InputError
from tidebook.llm.components import connected_components, merge_labels
from tidebook.llm.frames import (
    broadcast_if_small,
    is_finite_nonzero,
    materialize_lookup,
)
from tidebook.llm.quantised import (
    QuantisedVectors,
    iter_candidate_pairs,
    quantise,
    rescale_vectors,
)
from tidebook.operators.joins import attach_group_stats
from tidebook.workers import prepare_workers
from tidebook.workspace import materialize

TILE_ROWS = 4_096

# Target number of vector elements per tile and verification chunk. Longer vectors mean fewer rows.
TILE_COMPONENTS = 1 << 21

_CELL_KEYS = ["dimensions", "first_tile", "second_tile"]
_CONTENT_HASH_COLUMNS = ["hash1", "hash2"]
_TILE_SCHEMA = (
    "dimensions int, tile long, tiles long, "
    "hash1 binary, hash2 binary, codes binary, scales binary, errors binary"
)
_CANDIDATE_SCHEMA = "first_tile long, second_tile long, hash1 long, hash2 long"
_RESULT_SCHEMA = "hash1 long, hash2 long, node long, component long, links long"


def embedding_duplicate_groups(
    embeddings: DataFrame, threshold: float = 0.9, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Assign each row of ``vec_id`` and ``embedding`` to a near-duplicate group.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows are linked if their vectors are equal or their double-precision cosine similarity is at
    least ``threshold``. ``component_id`` is the minimum id in the connected component, and that row
    is marked ``kept``. Vectors of different lengths are never linked. Vectors that are null, empty
    or all zero, or that contain a null or non-finite element, have no links. Rows with a null id
    also have no links; they are kept and get a null component. Rows with the same id count as
    separate vectors but share a component. ``tile_rows`` does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise InputError("a cosine threshold lies between -1 and 1")
    prepare_workers(embeddings.sparkSession)
    vec_id = F.col("vec_id")
    vector = F.col("embedding")
    is_valid = vec_id.isNotNull() & is_finite_nonzero(vector)
    hashes = [
        F.when(is_valid, F.xxhash64(F.lit(name), vector)).alias(name)
        for name in _CONTENT_HASH_COLUMNS
    ]
    hashed = embeddings.select(vec_id.cast("long").alias("vec_id"), vector, *hashes)
    rows = materialize(hashed, "vectors")

    vectors = _assign_tiles(rows.where(F.col("hash1").isNotNull()), tile_rows)
    results = materialize(
        _verify_candidates(vectors, _find_candidates(vectors, threshold), threshold),
        "links",
    )

    duplicate_groups = vectors.where("copies > 1").select(
        *_CONTENT_HASH_COLUMNS, "copies", "node"
    )
    duplicate_edges = attach_group_stats(
        rows, duplicate_groups, _CONTENT_HASH_COLUMNS, "copies"
    ).select("vec_id", "node")
    components = connected_components(
        results.select("node", "component").union(duplicate_edges)
    )
    link_counts = (
        results.select(*_CONTENT_HASH_COLUMNS, "links")
        .union(duplicate_groups.select(*_CONTENT_HASH_COLUMNS, F.col("copies") - 1))
        .groupBy(*_CONTENT_HASH_COLUMNS)
        .agg(F.sum("links").alias("links"))
    )
    return (
        rows.join(
            materialize_lookup(link_counts, "link-counts"),
            _CONTENT_HASH_COLUMNS,
            "left",
        )
        .join(broadcast_if_small(components), vec_id == F.col("node"), "left")
        .select(
            vec_id,
            F.zeroifnull("links").alias("n_links"),
            F.coalesce("component", vec_id).alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
    )


def _assign_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Deduplicate vectors, adding the minimum id (``node``), count (``copies``) and ``tile``."""
    distinct = df.groupBy(*_CONTENT_HASH_COLUMNS).agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    distinct = materialize(
        distinct.withColumn("dimensions", F.size("embedding")), "distinct"
    )
    count = F.count("*")
    num_tiles = F.ceil(
        F.greatest(count / tile_rows, count * F.col("dimensions") / TILE_COMPONENTS)
    )
    tile_counts = materialize_lookup(
        distinct.groupBy("dimensions").agg(num_tiles.alias("tiles")), "layout"
    )
    return distinct.join(tile_counts, "dimensions").withColumn(
        "tile", F.pmod("hash1", "tiles")
    )


def _find_candidates(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the hashes of the vectors that pass the int8 prefilter, for each tile pair."""

    def serialize_tile(tile: pa.Table) -> pa.Table:
        arrays = quantise(_to_matrix(tile))._asdict()
        arrays |= {name: tile[name].to_numpy() for name in _CONTENT_HASH_COLUMNS}
        metadata = {name: tile[name][:1] for name in ("dimensions", "tile", "tiles")}
        return pa.table(
            metadata | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    def prefilter_tile_pair(tile_pair: pa.Table) -> pa.Table:
        def deserialize_column(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(tile_pair[name].to_pylist()), dtype)

        dimensions = tile_pair["dimensions"][0].as_py()
        codes = deserialize_column("codes", np.int8).reshape(-1, dimensions)
        quantised = QuantisedVectors(
            codes,
            deserialize_column("scales", np.float32),
            deserialize_column("errors", np.float32),
        )
        is_candidate = np.zeros(len(codes), bool)
        split_index = len(tile_pair["codes"][0].as_buffer()) // dimensions
        for left, right in iter_candidate_pairs(quantised, split_index, threshold):
            is_candidate[left] = is_candidate[right] = True
        tile_keys = {
            name: pa.repeat(tile_pair[name][0], is_candidate.sum())
            for name in _CELL_KEYS[1:]
        }
        return pa.table(
            tile_keys
            | {
                name: deserialize_column(name, np.int64)[is_candidate]
                for name in _CONTENT_HASH_COLUMNS
            }
        )

    serialized = vectors.groupBy("dimensions", "tile").applyInArrow(
        serialize_tile, _TILE_SCHEMA
    )
    paired = serialized.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    pair_keys = {
        "first_tile": F.least("tile", "partner"),
        "second_tile": F.greatest("tile", "partner"),
    }
    return _group_by_cell(paired.withColumns(pair_keys)).applyInArrow(
        prefilter_tile_pair, _CANDIDATE_SCHEMA
    )


def _verify_candidates(
    vectors: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return each linked vector's link count and minimum reachable node within each tile pair."""

    def verify_tile_pair(tile_pair: pa.Table) -> pa.Table:
        tile_pair = tile_pair.sort_by("tile")
        matrix = rescale_vectors(_to_matrix(tile_pair))
        norms = np.linalg.norm(matrix, axis=1)
        tile_ids = tile_pair["tile"].to_numpy()
        copy_counts = tile_pair["copies"].to_numpy()
        nodes, labels = np.unique(tile_pair["node"].to_numpy(), return_inverse=True)
        link_counts = np.zeros(len(matrix), np.int64)
        for pairs in iter_candidate_pairs(
            quantise(matrix), np.sum(tile_ids == tile_ids[0]), threshold
        ):
            num_chunks = 1 + len(pairs[0]) * matrix.shape[1] // TILE_COMPONENTS
            for left, right in np.array_split(np.array(pairs), num_chunks, axis=1):
                dot_products = np.einsum("ij,ij->i", matrix[left], matrix[right])
                is_match = dot_products / (norms[left] * norms[right]) >= threshold
                left, right = left[is_match], right[is_match]
                np.add.at(link_counts, left, copy_counts[right])
                np.add.at(link_counts, right, copy_counts[left])
                labels = merge_labels(labels, left, right)
        id_columns = {
            name: tile_pair[name] for name in (*_CONTENT_HASH_COLUMNS, "node")
        }
        return pa.table(
            id_columns | {"component": nodes[labels], "links": link_counts}
        ).filter(link_counts > 0)

    candidate_vectors = vectors.join(
        materialize_lookup(candidates, "suspects"), _CONTENT_HASH_COLUMNS
    )
    return _group_by_cell(candidate_vectors).applyInArrow(
        verify_tile_pair, _RESULT_SCHEMA
    )


def _group_by_cell(df: DataFrame) -> GroupedData:
    """Group rows by cell (tile pair), using an explicit partition count.

    Cells are small but compute-heavy, so AQE must not coalesce their partitions by size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *_CELL_KEYS).groupBy(*_CELL_KEYS)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
