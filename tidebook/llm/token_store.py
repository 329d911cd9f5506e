"""ORC storage of tokenized documents, for training jobs that read in parallel or by document.

A store has two tables. ``documents`` holds the token ids as run-length encoded ORC integers, in
files sorted by ``doc_id``. Stripes are small enough for parallel reads, and every row group has an
index entry and a Bloom filter on ``doc_id``, so selective reads skip nearly all other documents.
``shards`` has one row per file with its offset in the global token stream. It is written last, so
a store without it is incomplete and cannot be read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidebook.llm.batches import to_list_array, rebatch_by_bytes
from tidebook.llm.frames import broadcast_if_small, select_id_and_text
from tidebook.llm.pieces import BATCH_BYTES, PieceEncoder, read_tokenizer
from tidebook.sources import storage
from tidebook.workers import prepare_workers

DOCUMENT_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
SHARD_SCHEMA = (
    "shard int, first_doc_id long, last_doc_id long, tokens long, shard_start long"
)

_PIECES_PER_CALL = 512


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. ORC requires ``rows_per_index_entry`` to be at least 1,000."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.rows.between.memory.checks": 1_000,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


@dataclass(frozen=True)
class _HuggingFaceEncoder:
    """A Hugging Face tokenizer wrapped in a piece cache, built once per worker."""

    definition: str

    @cached_property
    def encode(self) -> PieceEncoder:
        tokenize = Tokenizer.from_str(self.definition).model.tokenize
        config = json.loads(self.definition)
        return PieceEncoder(config, lambda word: [token.id for token in tokenize(word)])


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new store sorted by ``doc_id``.

    Null or empty text is stored as just ``end_id``. No rows are dropped: null ids sort first, and
    duplicate ids are ordered by a hash of their text. One file is written per shuffle partition.
    Texts are sorted before encoding, so token ids are never shuffled.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    encoder_bc = spark.sparkContext.broadcast(
        _HuggingFaceEncoder(read_tokenizer(tokenizer_file))
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            ids = encoder_bc.value.encode(batch["text"])
            bounds = ids.offsets.to_numpy()
            offsets = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(ids), shard, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(
                        np.insert(ids.values.to_numpy(), bounds[1:], end_id), offsets
                    ),
                }
            )
            tokens_written += offsets[-1]

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded = sorted_docs.mapInArrow(encode_shard, DOCUMENT_SCHEMA)
    encoded.write.options(**layout.options()).orc(storage.join(location, "documents"))

    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = (
        _read(spark, location, "documents", DOCUMENT_SCHEMA)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.sum("n_tokens").alias("tokens"),
        )
        .withColumn("shard_start", F.zeroifnull(F.sum("tokens").over(preceding_shards)))
    )
    shards.write.orc(storage.join(location, "shards"))


def read_token_store(spark: SparkSession, location: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
    """
    shards = _read(spark, location, "shards", SHARD_SCHEMA).select(
        "shard", "shard_start"
    )
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return (
        _read(spark, location, "documents", DOCUMENT_SCHEMA)
        .join(broadcast_if_small(shards), "shard")
        .select("doc_id", start, "n_tokens", "ids")
    )


def _read(spark: SparkSession, location: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(storage.join(location, table))
