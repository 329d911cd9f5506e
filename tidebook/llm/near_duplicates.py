"""Cluster near-duplicate documents with MinHash LSH, without materializing candidate pairs.

Documents with identical shingle sets are deduplicated to one representative. Representatives that
share an LSH bucket are candidates. Candidates are shuffled into size-bounded groups (*cells*),
where a task compares them and emits only their connected components. There are two passes:

1. Candidates are grouped by anchor, the lowest id within two bucket hops. A group that fits in one
   cell is fully resolved there. In a larger group, each document is hashed to two cells, which
   connects a large cluster of near-duplicates at linear cost.
2. Candidates that share a bucket, but are neither connected nor known to have been compared, are
   compared block by block: each block (``side``) is split into tiles, and a cell holds a pair of
   tiles. Tiles of the same large component are never paired.

As a result, no bucket is capped, and the components are the same as if every candidate pair had
been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.batches import to_list_array, rebatch_by_bytes
from tidebook.llm.components import connected_components
from tidebook.llm.frames import (
    broadcast_if_small,
    document_key,
    materialize_lookup,
    unique_column_name,
)
from tidebook.llm.minhash import MinHash
from tidebook.operators.joins import attach_group_stats
from tidebook.operators.ordering import first_per_key
from tidebook.workers import prepare_workers
from tidebook.workspace import materialize

CELL_BYTES = 4 << 20

# Per-document overhead added to the text size. This also bounds the number of rows per cell.
_ROW_BYTES = 1_024

_SKETCH_SCHEMA = (
    "key struct<doc_id: long, hash: long>, weight long, n_shingles long, set_hash binary, "
    "buckets array<long>"
)


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), cell_bytes: int = CELL_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest id in the connected component, and that document is ``kept``.
    The similarity threshold is inclusive. Null texts and texts without words never match. Rows with
    a null id never match either; they are kept and have a null component. Rows with the same id
    belong to the same component, which includes the matches of all their texts. Long texts are not
    truncated. ``cell_bytes`` is the approximate limit on how much text a task compares at once; it
    does not affect the result.
    """
    sketches = _compute_sketches(docs, minhash)
    components = _find_components(docs, sketches, minhash, cell_bytes)
    doc_id = F.col("key.doc_id")
    return sketches.join(
        broadcast_if_small(components), doc_id == F.col("node"), "left"
    ).select(
        doc_id,
        "n_shingles",
        F.coalesce("component", doc_id).alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), cell_bytes: int = CELL_BYTES
) -> DataFrame:
    """Return the input rows that :func:`near_duplicate_groups` marks as kept, unchanged.

    Rows with the same id and text are deduplicated deterministically.
    """
    sketches = _compute_sketches(docs, minhash)
    key_col = unique_column_name(docs)
    drop_ids = _find_components(docs, sketches, minhash, cell_bytes).select(
        F.col("node").alias(key_col)
    )
    retained = docs.join(
        broadcast_if_small(drop_ids), F.col("doc_id") == F.col(key_col), "left_anti"
    )

    dup_keys = (
        sketches.groupBy(F.col("key").alias(key_col))
        .count()
        .where("count > 1")
        .drop("count")
    )
    dup_keys = materialize_lookup(dup_keys, "repeated")
    if dup_keys.isEmpty():
        return retained
    join_condition = document_key() == F.col(key_col)
    duplicates = retained.join(dup_keys, join_condition, "left_semi")
    duplicates = duplicates.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    deduped = first_per_key(duplicates, ["key"], [F.to_json("row")]).select("row.*")
    return retained.join(dup_keys, join_condition, "left_anti").union(deduped)


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Materialize one row per document with its shingle count, shingle set hash and LSH buckets."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = list(minhash.shingle_sets(batch["text"]))
            buckets = minhash.band_keys(minhash.signatures(sets))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "weight": pc.add(pc.binary_length(batch["text"]), _ROW_BYTES),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_hash": pa.array(
                        map(xxhash.xxh3_128_digest, sets), pa.binary()
                    ),
                    "buckets": to_list_array(
                        buckets.ravel(), minhash.bands * np.arange(len(sets) + 1)
                    ),
                }
            )

    prepare_workers(docs.sparkSession)
    return materialize(
        _keyed_texts(docs).mapInArrow(sketch_partition, _SKETCH_SCHEMA), "sketches"
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash, cell_bytes: int
) -> DataFrame:
    doc_id = F.col("key.doc_id")
    valid_sketches = sketches.where((F.col("n_shingles") > 0) & doc_id.isNotNull())
    sets = valid_sketches.groupBy("set_hash").agg(
        F.min(F.struct("key", "weight", "buckets")).alias("first"),
        F.count("*").alias("copies"),
    )
    sets = materialize(sets.select("set_hash", "copies", "first.*"), "sets")
    canonical_ids = sets.where("copies > 1").select(
        "set_hash", "copies", doc_id.alias("original")
    )
    duplicates = attach_group_stats(
        valid_sketches, canonical_ids, ["set_hash"], "copies"
    )

    members = _shared_buckets(sets)
    candidates = _assign_anchors(members, cell_bytes)
    candidate_keys = broadcast_if_small(candidates.select("key"))
    texts = (
        _keyed_texts(docs)
        .join(candidate_keys, "key", "left_semi")
        .dropDuplicates(["key"])
    )
    texts = materialize(texts, "candidate-texts")

    edges = _compare_candidates(texts, _assign_initial_cells(candidates), minhash)
    components = connected_components(
        edges.union(duplicates.select(doc_id, "original"))
    )

    assignments = _assign_remaining_cells(members, candidates, components, cell_bytes)
    edges = materialize(_compare_candidates(texts, assignments, minhash), "links")
    return (
        components if edges.isEmpty() else connected_components(edges.union(components))
    )


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, each with its bucket's lowest document id."""
    members = sets.select("key", "weight", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("key.doc_id").alias("lowest")
    )
    bucket_stats = materialize(bucket_stats.where("size > 1"), "buckets")
    shared_members = attach_group_stats(members, bucket_stats, ["bucket"], "size")
    return materialize(shared_members.drop("size"), "members")


def _assign_anchors(members: DataFrame, cell_bytes: int) -> DataFrame:
    """Return each candidate with its ``anchor`` and the number of ``cells`` its group needs."""
    # A document is in at most one bucket per band, which bounds the window partition size.
    min_neighbour_id = F.min("lowest").over(Window.partitionBy("key"))
    bucket_anchors = (
        members.withColumn("nearest", min_neighbour_id)
        .groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("nearest").alias("anchor"))
    )
    doc_anchors = (
        attach_group_stats(
            members, materialize(bucket_anchors, "reach"), ["bucket"], "size"
        )
        .groupBy("key", "weight")
        .agg(F.min("anchor").alias("anchor"))
    )
    weighted = _with_group_weight(materialize(doc_anchors, "anchors"), "anchor")
    size_ratio = F.col("group_weight") / cell_bytes
    num_cells = F.when(size_ratio <= 1, 1).otherwise(F.ceil(2 * size_ratio))
    return materialize(
        weighted.withColumn("cells", num_cells).drop("group_weight"), "candidates"
    )


def _assign_initial_cells(candidates: DataFrame) -> DataFrame:
    salts = [
        F.pmod(F.xxhash64("key", F.lit(seed)), F.col("cells")) for seed in range(2)
    ]
    assignments = candidates.withColumn(
        "number", F.explode(F.array_distinct(F.array(*salts)))
    )
    cell = F.xxhash64("anchor", "number").alias("cell")
    return assignments.select("key", F.col("key.doc_id").alias("node"), cell)


def _assign_remaining_cells(
    members: DataFrame, candidates: DataFrame, components: DataFrame, cell_bytes: int
) -> DataFrame:
    """Assign both documents of every unresolved candidate pair to a common cell."""
    doc_id, node = F.col("key.doc_id"), F.col("node")
    tile_bytes = cell_bytes / 2
    labelled = candidates.join(
        broadcast_if_small(components), doc_id == node, "left"
    ).select(
        "key",
        "weight",
        "anchor",
        F.coalesce("component", doc_id).alias("node"),
        F.when(F.col("cells") == 1, F.col("anchor")).alias("settled_in"),
    )
    # Each large component gets its own block ("side"); the rest of an anchor group shares one.
    is_large = F.col("group_weight") > tile_bytes
    block = F.xxhash64(is_large, F.when(is_large, node).otherwise(F.col("anchor")))
    blocks = _with_group_weight(materialize(labelled, "labelled"), "node").withColumn(
        "side", block
    )
    blocks = _with_group_weight(blocks.drop("group_weight"), "side")
    tiles = F.ceil(F.col("group_weight") / tile_bytes).alias("tiles")
    blocks = materialize_lookup(
        blocks.select("key", "node", "settled_in", "side", tiles), "sides"
    )

    member_blocks = members.select("bucket", "key").join(blocks, "key")
    block_stats = member_blocks.groupBy("bucket", "side", "tiles", "settled_in").agg(
        F.min(node).alias("low"), F.max(node).alias("high")
    )
    block_stats = block_stats.select(
        "bucket", F.struct(*block_stats.columns[1:]).alias("other")
    )
    other = F.col("other")
    is_disconnected = (other["low"] != node) | (other["high"] != node)
    already_compared = F.coalesce(
        other["settled_in"] == F.col("settled_in"), F.lit(False)
    )
    own_tile = F.xxhash64("side", F.pmod(F.xxhash64("key"), F.col("tiles")))
    tile = F.col("tile")
    other_tile = F.xxhash64("side", "number")
    cell = F.xxhash64(F.least(tile, other_tile), F.greatest(tile, other_tile))
    return (
        member_blocks.join(materialize_lookup(block_stats, "presence"), "bucket")
        .where(is_disconnected & ~already_compared)
        .select("key", "node", own_tile.alias("tile"), "other.side", "other.tiles")
        .distinct()
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("key", "node", cell.alias("cell"))
    )


def _compare_candidates(
    texts: DataFrame, assignments: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges from each ``node`` to the lowest node it is connected to within a cell."""

    def compare_cell(cell: pa.Table) -> pa.Table:
        nodes, labels = np.unique(cell["node"].to_numpy(), return_inverse=True)
        component_ids = np.empty_like(nodes)
        component_ids[labels] = nodes[
            minhash.link(cell["text"].combine_chunks(), labels)
        ]
        return pa.table({"node": nodes, "component": component_ids}).filter(
            component_ids != nodes
        )

    cells = (
        texts.join(materialize_lookup(assignments, "visits"), "key")
        .drop("key")
        .groupBy("cell")
    )
    return cells.applyInArrow(compare_cell, "node long, component long")


def _with_group_weight(df: DataFrame, group_col: str) -> DataFrame:
    weights = df.groupBy(group_col).agg(F.sum("weight").alias("group_weight"))
    return attach_group_stats(
        df, materialize(weights, "weights"), [group_col], "group_weight"
    )


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("key"), F.col("text").cast("string").alias("text")
    )
