"""Score documents with a Brown class-based bigram model.

``P(word | previous word) = P(class | previous class) * P(word | class)``.

Classes are learned by exchange clustering of all training words, using exact bigram counts. Words
seen only once are initialized by suffix. Out-of-vocabulary (OOV) words use the class distribution
of the training words in the same suffix group.

Emission probabilities use exact word counts. The vocabulary grows with the corpus, so it remains a
DataFrame: documents are stored in blocks, and each block's distinct words are joined to it once.
Even a very frequent word contributes only one row per block to that join. Lookup results from
training are saved for reuse in scoring.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.guards import InputError
from tidebook.llm.batches import (
    as_bytes,
    to_list_array,
    lengths_to_offsets,
    pack_numbers,
    rebatch_by_bytes,
    split_words,
    unpack_numbers,
)
from tidebook.llm.bigrams import SEQUENCE_SCHEMA, count_bigrams
from tidebook.llm.class_maps import BroadcastClasses, build_class_map
from tidebook.llm.frames import select_id_and_text
from tidebook.llm.word_classes import exchange_classes
from tidebook.sources.tables import write_parquet
from tidebook.workers import prepare_workers
from tidebook.workspace import materialize, new_scratch_path, short_lived_scratch

BLOCK_BYTES = 16 << 20
SHARD_TOKENS = 1 << 20
ENDING_BYTES = 3
# Approximate upper bound on the vocabulary bytes held by one lookup task.
LOOKUP_BYTES = 32 << 20

# Hash table overhead per word, excluding the word's bytes, which are stored in both key and row.
_ENTRY_BYTES = 100

# End-of-text token, safe because words are never empty. It has code 0 in every block, and class 0.
_END = b""

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, training array<boolean>, lengths array<long>, codes binary, "
    "words array<binary>, endings array<smallint>, counts array<long>"
)
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class ClassSettings:
    """Model hyperparameters.

    ``smoothing`` is the number of transition pseudocounts added per class, spread according to the
    overall class distribution.
    """

    classes: int = 64
    ending_groups: int = 1_024
    max_sweeps: int = 8
    smoothing: float = 64.0

    def __post_init__(self) -> None:
        if self.classes < 2 or self.ending_groups < 1 or self.smoothing <= 0:
            raise InputError(
                "a model needs two classes, an ending group and some smoothing"
            )


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model. Only its DataFrames grow with the corpus.

    ``vocabulary`` holds each ``word``, its ``count`` and its class id (``kind``). ``ending_shares``
    holds the class distribution of each suffix group. ``corpus_words``, if present, caches the
    packed ``counts`` and ``kinds`` of the words in each block of the training ``corpus``.
    """

    settings: ClassSettings
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    ending_shares: np.ndarray
    transitions: np.ndarray
    class_totals: np.ndarray
    corpus: DataFrame | None = None
    corpus_words: DataFrame | None = None


def encode_corpus(
    docs: DataFrame, training: Column | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize documents and materialize dictionary-encoded blocks for training and scoring.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text
    token; a null or empty text has only that token. Models train on the rows where ``training`` is
    true (all rows by default). Rows are not deduplicated. A text is never split across blocks,
    regardless of its length.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            rebatch_by_bytes(batches, block_bytes), first_block_id
        ):
            yield _encode_block(block_id, batch)

    prepare_workers(docs.sparkSession)
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    blocks = select_id_and_text(docs, is_training.alias("training")).mapInArrow(
        encode_partition, _BLOCK_SCHEMA
    )
    return _materialize_large_rows(blocks, "blocks")


def train_class_model(
    corpus: DataFrame,
    settings: ClassSettings = ClassSettings(),
    shard_tokens: int = SHARD_TOKENS,
) -> ClassModel:
    """Train a model on an encoded corpus by counting and clustering all its training words.

    Emissions use add-one smoothing within each class, with one extra slot for OOV words.
    Transitions are smoothed towards the overall class distribution, so scores are finite even if
    the training set is empty. Words are hash-partitioned into one shard per ``shard_tokens``
    tokens. If a single word's count exceeds that, its bigrams are split across shards, which does
    not affect class reassignments.
    """
    spark = corpus.sparkSession
    prepare_workers(spark)
    with _eager_shuffle_cleanup(spark):
        total_tokens = (
            corpus.select(F.explode("counts").alias("count"))
            .agg(F.sum("count"))
            .first()[0]
        )
        num_shards = 1 + (total_tokens or 0) // shard_tokens
        indexed_words = materialize(
            _assign_word_ids(corpus, num_shards, settings), "words"
        )
        initial_classes = _initialize_classes(indexed_words, settings.classes)
        vocabulary_path = new_scratch_path(spark, "vocabulary")
        corpus_words_path = new_scratch_path(spark, "corpus-words")
        with short_lived_scratch(spark):
            sequences = _training_sequences(corpus, indexed_words, shard_tokens)
            sequences = _materialize_large_rows(sequences, "sequences")
            bigrams = _materialize_large_rows(
                count_bigrams(sequences, num_shards), "bigrams", "shard"
            )
            class_map = build_class_map(
                initial_classes, bigrams, num_shards, settings.classes
            )
            class_map, transition_counts = exchange_classes(
                class_map, settings.max_sweeps
            )
            classified_words = write_parquet(
                class_map.classify(indexed_words), vocabulary_path
            )
            corpus_words = None
            if isinstance(class_map, BroadcastClasses):
                class_ids = class_map.classify_packed(F.col("words")).alias("kinds")
                corpus_words = _write_large_rows(
                    sequences.select("asker", "counts", class_ids), corpus_words_path
                )
            class_map.release()
    vocabulary = classified_words.select("word", "count", "kind")

    tokens_per_class = transition_counts.sum(axis=1)
    class_prior = (tokens_per_class + 1) / (tokens_per_class + 1).sum()
    transitions = (transition_counts + settings.smoothing * class_prior) / (
        tokens_per_class[:, None] + settings.smoothing
    )

    words_per_class = np.zeros(settings.classes)
    for class_id, count in vocabulary.groupBy("kind").count().collect():
        words_per_class[class_id] = count
    class_totals = tokens_per_class + words_per_class + 1
    # Class 0 contains only the end-of-text token, so it needs no OOV slot.
    class_totals[0] = tokens_per_class[0] + 1
    corpus_stats = int(tokens_per_class.sum()), int(words_per_class.sum())
    suffix_probs = _suffix_class_probabilities(classified_words, settings)
    return ClassModel(
        settings,
        vocabulary,
        *corpus_stats,
        suffix_probs,
        transitions,
        class_totals,
        corpus,
        corpus_words,
    )


def score_corpus(corpus: DataFrame, model: ClassModel) -> DataFrame:
    """Return one row of scores per document. The encoded corpus need not be the training corpus.

    Columns: ``doc_id``, ``held_out`` (not marked for training), ``n_tokens``, ``n_known`` (seen in
    training), ``base_score`` (log10 probability under an add-one unigram baseline), ``score``
    (log10 probability under the model) and ``perplexity``.
    """
    settings = model.settings
    # Class membership: one-hot rows for known words, then suffix group distributions for OOV words.
    membership = np.vstack([np.eye(settings.classes), model.ending_shares])
    scaled_transitions = model.transitions / model.class_totals
    log_total = np.log10(model.tokens + model.distinct_tokens + 1)
    use_cached_lookup = corpus is model.corpus and model.corpus_words is not None

    def score_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        suffix_hashes = block["endings"][0].values.to_numpy().astype(np.int32)
        if use_cached_lookup:
            counts, class_ids = (
                unpack_numbers(lookup[name][0]) for name in ("counts", "kinds")
            )
        else:
            counts, class_ids = (
                _index_by_code(lookup, name, len(suffix_hashes))
                for name in ("count", "kind")
            )
        oov_class_ids = settings.classes + suffix_hashes % settings.ending_groups
        class_ids = np.where(counts > 0, class_ids.astype(np.int32), oov_class_ids)
        codes = unpack_numbers(block["codes"][0])
        lengths = block["lengths"][0].values.to_numpy()
        doc_starts = lengths_to_offsets(lengths)[:-1]
        token_classes = class_ids[codes]
        # Every text is preceded by an end-of-text token; for the first text, np.roll wraps around.
        log_transitions = np.log10(membership @ scaled_transitions @ membership.T)[
            np.roll(token_classes, 1), token_classes
        ]
        log_counts = np.add.reduceat(np.log10(counts + 1)[codes], doc_starts)
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "held_out": pc.invert(block["training"][0].values),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (counts > 0)[codes], doc_starts, dtype=np.int64
                ),
                "base_score": log_counts - lengths * log_total,
                "score": log_counts + np.add.reduceat(log_transitions, doc_starts),
            }
        )

    lookup_df = (
        model.corpus_words
        if use_cached_lookup
        else _join_vocabulary(corpus, model.vocabulary)
    )
    blocks = corpus.drop("words", "counts").groupBy("block")
    scores = blocks.cogroup(lookup_df.groupBy("asker")).applyInArrow(
        score_block, _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _encode_block(block: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(rows["text"]))
    distinct_words = pa.concat_arrays([pa.array([_END]), words.distinct])
    codes = np.insert(words.codes + 1, words.offsets[1:], 0)
    lengths = words.lengths + 1
    training_mask = np.repeat(rows["training"].to_numpy(zero_copy_only=False), lengths)
    suffixes = pc.binary_slice(distinct_words, -ENDING_BYTES).dictionary_encode()
    suffix_hashes = np.array(
        [zlib.crc32(suffix) >> 17 for suffix in as_bytes(suffixes.dictionary)], np.int16
    )

    def to_single_row(values: np.ndarray | pa.Array) -> pa.ListArray:
        return to_list_array(values, np.array([0, len(values)]))

    return pa.record_batch(
        {
            "block": [block],
            "doc_ids": to_single_row(rows["doc_id"]),
            "training": to_single_row(rows["training"]),
            "lengths": to_single_row(lengths),
            "codes": [pack_numbers(codes)],
            "words": to_single_row(distinct_words),
            "endings": to_single_row(suffix_hashes[suffixes.indices.to_numpy()]),
            "counts": to_single_row(
                np.bincount(codes[training_mask], minlength=len(distinct_words))
            ),
        }
    )


def _join_vocabulary(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join each block's words to the vocabulary, keying results by block (``asker``) and ``code``."""
    words = F.posexplode("words").alias("code", "word")
    block_words = corpus.select(F.col("block").alias("asker"), words)
    num_partitions = _num_lookup_partitions(corpus, vocabulary)
    # A shuffle hash join avoids sorting all blocks' words. It cannot spill, so cap partition size.
    build_side = vocabulary.repartition(num_partitions, "word").hint("shuffle_hash")
    return (
        block_words.repartition(num_partitions, "word")
        .join(build_side, "word")
        .drop("word")
    )


def _num_lookup_partitions(corpus: DataFrame, vocabulary: DataFrame) -> int:
    """Return the partition count for the vocabulary join.

    Each task gets at most about one scan split's words and ``LOOKUP_BYTES`` of the vocabulary.
    """
    vocabulary_bytes = vocabulary.agg(
        F.sum(2 * F.length("word").cast("long") + _ENTRY_BYTES)
    ).first()[0]
    return max(
        corpus.rdd.getNumPartitions(), 1 + (vocabulary_bytes or 0) // LOOKUP_BYTES
    )


def _index_by_code(lookup: pa.Table, column: str, size: int) -> np.ndarray:
    """Convert a block's lookup column to a dense array indexed by code, with 0 for OOV words."""
    values = np.zeros(size, np.int64)
    values[lookup["code"].to_numpy()] = lookup[column].to_numpy()
    return values


def _assign_word_ids(
    corpus: DataFrame, shards: int, settings: ClassSettings
) -> DataFrame:
    """Return each training ``word`` with its ``count``, suffix ``group`` and id (``number``).

    Within a shard, ids are assigned in descending order of frequency.
    """
    shard = F.pmod(F.xxhash64("word"), F.lit(shards))
    rank = (
        F.row_number().over(Window.partitionBy(shard).orderBy(F.desc("count"), "word"))
        - 1
    )
    return (
        corpus.select(F.inline(F.arrays_zip("words", "endings", "counts")))
        .toDF("word", "ending", "count")
        .where("count > 0")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
        .select(
            "word",
            "count",
            (F.col("ending") % settings.ending_groups).alias("group"),
            (rank.cast("long") * shards + shard).alias("number"),
        )
    )


def _initialize_classes(numbered: DataFrame, count: int) -> DataFrame:
    """Assign an initial class (``kind``) to each word id (``number``).

    The end-of-text token gets class 0, and words are assigned round-robin to the other classes.
    Words seen only once are assigned by suffix group instead, because spreading them evenly would
    make all classes look alike.
    """
    word_id = F.col("number")
    is_end_token = F.length("word") == 0
    end_token_id = numbered.where(is_end_token).agg(F.max(word_id)).first()[0]
    rank = word_id - (word_id > (end_token_id or 0)).cast("long")
    bucket_key = F.when(F.col("count") == 1, F.col("group")).otherwise(rank)
    class_id = F.when(is_end_token, 0).otherwise(1 + bucket_key % (count - 1))
    return numbered.select(word_id, class_id.alias("kind"))


def _training_sequences(
    corpus: DataFrame, numbered: DataFrame, shard_tokens: int
) -> DataFrame:
    """Return each block's training tokens as packed word ids (``numbers``), and its ``hot`` ids.

    ``words`` and ``counts`` hold the packed word id and corpus-wide count of each block-local code.
    """

    def map_to_word_ids(block: pa.Table, lookup: pa.Table) -> pa.Table:
        codes = unpack_numbers(block["codes"][0])
        word_ids, counts = (
            _index_by_code(lookup, name, codes.max() + 1)
            for name in ("number", "count")
        )
        is_training = block["training"][0].values.to_numpy(zero_copy_only=False)
        training_mask = np.repeat(is_training, block["lengths"][0].values.to_numpy())
        hot_word_ids = word_ids[counts > shard_tokens]
        return pa.table(
            {
                "numbers": [pack_numbers(word_ids[codes[training_mask]])],
                "hot": to_list_array(hot_word_ids, np.array([0, len(hot_word_ids)])),
                "asker": block["block"],
                "words": [pack_numbers(word_ids)],
                "counts": [pack_numbers(counts)],
            }
        )

    lookup_df = _join_vocabulary(corpus, numbered.select("word", "number", "count"))
    schema = f"{SEQUENCE_SCHEMA}, asker long, words binary, counts binary"
    blocks = corpus.select("block", "training", "lengths", "codes").groupBy("block")
    return blocks.cogroup(lookup_df.groupBy("asker")).applyInArrow(
        map_to_word_ids, schema
    )


def _suffix_class_probabilities(
    classified_words: DataFrame, settings: ClassSettings
) -> np.ndarray:
    """Estimate ``P(class | suffix group)`` from distinct word counts.

    Each group is smoothed with one pseudocount, spread according to the overall class distribution.
    """
    class_counts = np.zeros((settings.ending_groups, settings.classes))
    count_table = (
        classified_words.where("kind > 0").groupBy("group", "kind").count().toArrow()
    )
    groups, class_ids, counts = (column.to_numpy() for column in count_table.columns)
    class_counts[groups, class_ids] = counts
    prior_counts = class_counts.sum(axis=0)[1:] + 1
    class_counts[:, 1:] += prior_counts / prior_counts.sum()
    return class_counts / class_counts.sum(axis=1, keepdims=True)


def _materialize_large_rows(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    return _write_large_rows(
        df, new_scratch_path(df.sparkSession, label), *partition_by
    )


def _write_large_rows(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    # One row per row group: rows are megabytes, and Parquet readers and writers buffer whole groups.
    options = {"parquet.block.row.count.limit": 1, "compression": "zstd"}
    df.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, rather than at garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)
