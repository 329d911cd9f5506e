"""Rank all documents against many query items with BM25, using a query-side inverted index.

The items are indexed instead of the corpus. Their inverted index is broadcast, per-document term
counts are streamed through it, and each task keeps a top-k heap per item. Only document
frequencies and those heaps are shuffled, so a term that appears in every document costs no more
than its postings. Scores are integers, so results do not depend on partitioning.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.guards import InputError
from tidebook.llm.batches import (
    TokenizedTexts,
    as_bytes,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rebatch_by_bytes,
    slice_by_budget,
    split_words,
)
from tidebook.llm.frames import select_id_and_text
from tidebook.operators.joins import union_by_name
from tidebook.operators.ordering import top_per_key
from tidebook.workers import prepare_workers
from tidebook.workspace import materialize, run_concurrently

# Maximum bytes of item text per broadcast index. The corpus is scanned once per block.
BLOCK_BYTES = 8 << 20

# Documents are scored in chunks that touch about this many postings and score matrix cells.
SCORING_CELLS = 1 << 19

_BYTES_PER_ITEM = 32

# A term is a run of ASCII letters, digits and non-ASCII characters; A-Z are lowercased.
_TERM_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic. ``k1_tenths`` controls term frequency saturation and
    ``b_percent`` controls document length normalization."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weights(self, num_docs: int, doc_freqs: np.ndarray) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), scaled by 1000 and rounded down."""
        ratios = (
            (2 * num_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def length_norms(self, lengths: np.ndarray, stats: CorpusStatistics) -> np.ndarray:
        """Return length norms (100 at average length), using Python ints to avoid overflow."""
        scale = self.b_percent * stats.documents
        base = 100 - self.b_percent
        return np.array(
            [base + scale * n // stats.terms for n in lengths.tolist()], np.int64
        )

    def saturated(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, scaled by one million."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


class CorpusStatistics(NamedTuple):
    """The number of documents with terms, their total term count, and each indexed term's IDF."""

    documents: int
    terms: int
    weights: np.ndarray


class InvertedIndex(NamedTuple):
    """An inverted index over the items, in compressed sparse row (CSR) format.

    The posting list of term ``t`` is ``holders[starts[t]:starts[t + 1]]``, and ``repeats`` holds
    the corresponding term frequencies.
    """

    items: pa.Table
    terms: pa.Array
    starts: np.ndarray
    holders: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> InvertedIndex:
        tokens = split_terms(items["text"].combine_chunks().fill_null(""))
        postings = _count_pairs(tokens.codes, tokens.owners, len(tokens.distinct))
        return cls(
            items.drop_columns("text").combine_chunks(), tokens.distinct, *postings
        )

    def scores(
        self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the document-by-item score matrix from each document's BM25 term weights."""
        lengths = self.starts[terms + 1] - self.starts[terms]
        postings = concat_ranges(self.starts[terms], lengths)
        matrix = np.zeros((len(sizes), len(self.items)), np.int64)
        cells = (
            np.repeat(lengths_to_segment_ids(sizes) * len(self.items), lengths)
            + self.holders[postings]
        )
        np.add.at(
            matrix.reshape(-1),
            cells,
            np.repeat(weights, lengths) * self.repeats[postings],
        )
        return matrix


class TopKHeaps:
    """Track the top ``k`` documents with positive scores per item, breaking ties by lowest id."""

    def __init__(self, items: int, k: int) -> None:
        self._k = k
        self._heaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        # Cache the minimum of each full heap so one vectorized check rejects most candidates.
        self._weakest_scores = np.zeros(items, np.int64)
        self._weakest_ids = np.full(items, np.iinfo(np.int64).min)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        wins_tie = (scores == self._weakest_scores) & (
            doc_ids[:, None] < self._weakest_ids
        )
        rows, items = np.nonzero((scores > self._weakest_scores) | wins_tie)
        candidates = zip(
            items.tolist(), scores[rows, items].tolist(), doc_ids[rows].tolist()
        )
        for item, score, doc_id in candidates:
            heap = self._heaps[item]
            push = heapq.heappush if len(heap) < self._k else heapq.heappushpop
            push(heap, (score, -doc_id))
        for item in np.unique(items).tolist():
            if len(heap := self._heaps[item]) == self._k:
                self._weakest_scores[item], self._weakest_ids[item] = (
                    heap[0][0],
                    -heap[0][1],
                )

    def entries(self) -> np.ndarray:
        """Return all heap entries as a 3 x N array of item indices, document ids and scores."""
        hits = [
            (item, -id_, score)
            for item, heap in self._heaps.items()
            for score, id_ in heap
        ]
        return np.array(hits, np.int64).reshape(-1, 3).T


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scorer: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents per item as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` must have ``item_id`` and ``text`` columns. Neither items nor documents are truncated,
    and every occurrence of a term in an item contributes to the score. Only positive scores are
    returned, so an item that is null, empty or has no matching term produces no rows. Ranks start
    at 1, and ties are broken by ascending ``doc_id``.

    ``docs`` is not deduplicated. Documents without terms are ignored, and documents with a null id
    only contribute to the corpus statistics. Items are deduplicated, and different texts with the
    same ``item_id``, which may be null, are ranked separately. ``block_bytes`` does not affect the
    result.
    """
    if k < 1:
        raise InputError("a search returns at least one document per item")
    prepare_workers(docs.sparkSession)
    deduped = items.select(
        "item_id", F.col("text").cast("string").alias("text")
    ).distinct()
    keyed = materialize(
        deduped.withColumn("item_key", F.xxhash64("item_id", "text")), "items"
    )
    schema = (
        f"{keyed.drop('text').schema.toNullable().toDDL()}, doc_id long, score long"
    )

    def search_block(block: DataFrame) -> DataFrame:
        index_bc = docs.sparkSession.sparkContext.broadcast(
            InvertedIndex.of(block.toArrow())
        )
        counts = materialize(_term_counts(docs, index_bc), "term-counts")
        stats = _compute_corpus_statistics(counts, len(index_bc.value.terms), scorer)
        return _score_top_k(counts, index_bc, stats, scorer, k, schema)

    partial_top_k = union_by_name(
        *map(search_block, _split_into_blocks(keyed, block_bytes))
    )
    top_k = top_per_key(
        partial_top_k, ["item_key"], [F.desc("score"), F.asc("doc_id")], k
    )
    return top_k.select("item_id", F.col("position").alias("rank"), "doc_id", "score")


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into terms. ``texts`` must not contain nulls."""
    normalized = pa.array(
        [text.translate(_TERM_BYTES) for text in as_bytes(texts)], pa.binary()
    )
    return split_words(normalized.view(pa.string()))


def _split_into_blocks(
    items: DataFrame, max_bytes: int, bit: int = 0
) -> Iterator[DataFrame]:
    """Split items on successive key bits until each block fits in ``max_bytes`` or has one item."""
    size = F.sum(F.zeroifnull(F.octet_length("text")) + _BYTES_PER_ITEM)
    if not items.agg(
        (size > max_bytes) & (F.min("item_key") < F.max("item_key"))
    ).first()[0]:
        yield items
        return
    for bit_value in (0, 1):
        subset = items.where(F.getbit("item_key", F.lit(bit)) == bit_value)
        yield from _split_into_blocks(subset, max_bytes, bit + 1)


def _term_counts(docs: DataFrame, index_bc: Broadcast[InvertedIndex]) -> DataFrame:
    """Return the ``length``, indexed ``terms`` and their ``counts`` per document that has terms."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            tokens = split_terms(batch["text"])
            code_to_id = (
                pc.index_in(tokens.distinct, index_bc.value.terms)
                .fill_null(-1)
                .to_numpy()
            )
            term_ids = code_to_id[tokens.codes]
            hits = np.flatnonzero(term_ids >= 0)
            offsets, terms, counts = _count_pairs(
                tokens.owners[hits], term_ids[hits], len(batch)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "length": tokens.lengths,
                "terms": to_list_array(terms.astype(np.int32), offsets),
                "counts": to_list_array(counts.astype(np.int32), offsets),
            }
            yield pa.record_batch(columns).filter(tokens.lengths > 0)

    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    return select_id_and_text(docs).mapInArrow(count_terms, schema)


def _compute_corpus_statistics(
    counts: DataFrame, vocab_size: int, scorer: Bm25
) -> CorpusStatistics:
    totals = counts.agg(F.count("*"), F.zeroifnull(F.sum("length")))
    freqs_df = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    (num_docs, num_terms), freqs = run_concurrently(
        counts.sparkSession, [totals.first, freqs_df.toArrow]
    )
    doc_freqs = np.zeros(vocab_size, np.int64)
    doc_freqs[freqs["term"].to_numpy()] = freqs["count"].to_numpy()
    return CorpusStatistics(num_docs, num_terms, scorer.weights(num_docs, doc_freqs))


def _score_top_k(
    counts: DataFrame,
    index_bc: Broadcast[InvertedIndex],
    corpus_stats: CorpusStatistics,
    scorer: Bm25,
    k: int,
    schema: str,
) -> DataFrame:
    """Score documents against the broadcast index. Each task emits at most ``k`` rows per item."""
    stats_bc = counts.sparkSession.sparkContext.broadcast(corpus_stats)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, stats = index_bc.value, stats_bc.value
        heaps = TopKHeaps(len(index.items), k)
        postings_per_term = np.diff(index.starts)
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            sizes = batch["terms"].value_lengths().to_numpy()
            terms = batch["terms"].flatten().to_numpy()
            offsets = lengths_to_offsets(sizes)
            term_freqs = batch["counts"].flatten().to_numpy().astype(np.int64)
            norms = np.repeat(
                scorer.length_norms(batch["length"].to_numpy(), stats), sizes
            )
            weights = stats.weights[terms] * scorer.saturated(term_freqs, norms)
            postings_per_doc = np.diff(
                lengths_to_offsets(postings_per_term[terms])[offsets]
            )
            for chunk in slice_by_budget(
                postings_per_doc + len(index.items), SCORING_CELLS
            ):
                span = slice(offsets[chunk.start], offsets[chunk.stop])
                heaps.offer(
                    doc_ids[chunk],
                    index.scores(sizes[chunk], terms[span], weights[span]),
                )
        items, doc_ids, scores = heaps.entries()
        results = index.items.take(items).append_column("doc_id", [doc_ids])
        yield from results.append_column("score", [scores]).to_batches()

    return counts.where(F.isnotnull("doc_id")).mapInArrow(score_partition, schema)


def _count_pairs(
    rows: np.ndarray, columns: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count (row, column) pairs and return CSR arrays: row offsets, column indices and counts."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | columns, return_counts=True)
    return (
        np.searchsorted(pairs, np.arange(row_count + 1) << 32),
        pairs & 0xFFFFFFFF,
        counts,
    )
