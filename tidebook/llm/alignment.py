"""Align two tokenizers, A and B, over a corpus, to distil or transfer a model across vocabularies.

Both tokenizers encode each full text, prefixed with one space. Their shared token boundaries split
the tokens into *groups* that decode to the same bytes. Two tokens that end at the same byte offset
form a *link*: there, both models have consumed the same text, so their predictions are comparable.

A text that is null or empty, or that does not round-trip through both tokenizers, gets no tokens
on either side. Every input row produces an output row, including duplicates and rows with a null
id. Very long texts are aligned without chunking.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.batches import (
    as_bytes,
    to_list_array,
    to_binary_array,
    lengths_to_offsets,
    pack_numbers,
    rebatch_by_bytes,
    slice_by_budget,
    unpack_numbers,
)
from tidebook.llm.frames import select_id_and_text
from tidebook.llm.intervals import Alignment, TokenSpans, coalesce
from tidebook.llm.lossless import LosslessTokenizer, read_lossless_tokenizer
from tidebook.llm.pieces import BATCH_BYTES
from tidebook.workers import prepare_workers
from tidebook.workspace import materialize

# The alignment sweep needs about 80 bytes per token, so it uses smaller batches than the encoders.
SWEEP_BYTES = 1 << 19

_ALIGNED_SCHEMA = (
    "doc_id long, a_ids array<int>, b_ids array<int>, "
    "groups array<struct<a_end: int, b_end: int, bytes: int>>, "
    "overlaps array<struct<a: int, b: int, bytes: int>>"
)
_DOCUMENT_FIELDS = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)
_BLOCK_SCHEMA = (
    f"documents array<struct<{_DOCUMENT_FIELDS}>>, "
    "pairs array<struct<pair long, count long>>, links binary"
)

# Delimiters that can follow an id in serialized groups, as in ``a1,a2|b1;a3|b2,b3``.
_MARKS = (",", "|", ";", "")
_AFTER_A, _AFTER_GROUP, _AFTER_TEXT = 1, 2, 3


@dataclass(frozen=True)
class TokenizerPair:
    a: LosslessTokenizer
    b: LosslessTokenizer

    @classmethod
    def from_files(cls, a_file: str, b_file: str) -> TokenizerPair:
        return cls(read_lossless_tokenizer(a_file), read_lossless_tokenizer(b_file))

    def align(self, texts: pa.Array) -> Iterator[tuple[slice, Alignment]]:
        """Yield consecutive row slices and their alignments. ``texts`` must not contain nulls."""
        prefixed = pa.array(
            [text and b" " + text for text in as_bytes(texts)], pa.large_binary()
        )
        encoded = [
            (tokenizer.spellings, tokenizer.encode(prefixed))
            for tokenizer in (self.a, self.b)
        ]
        for row_slice in slice_by_budget(
            pc.binary_length(prefixed).to_numpy(), SWEEP_BYTES
        ):
            (a, a_text), (b, b_text) = (
                _decode_with_offsets(vocab, ids[row_slice]) for vocab, ids in encoded
            )
            is_lossless = np.array(
                pc.and_(
                    pc.equal(a_text, prefixed[row_slice]),
                    pc.equal(b_text, prefixed[row_slice]),
                )
            )
            yield row_slice, coalesce(
                _mask_tokens(a, is_lossless), _mask_tokens(b, is_lossless)
            )

    def written_groups(self, alignment: Alignment) -> pa.Array:
        """Serialize each text's groups as decimal token ids: ``a1,a2|b1;a3|b2,b3``."""
        a, b, a_ends, b_ends, *_ = alignment
        a_codes = a.ids * len(_MARKS)
        b_codes = b.ids * len(_MARKS)
        a_codes[a_ends - 1] += _AFTER_A
        b_codes[b_ends - 1] += _AFTER_GROUP
        b_codes[np.unique(b.firsts)[1:] - 1] += _AFTER_TEXT - _AFTER_GROUP
        # The output switches between A and B tokens wherever either side of a group ends.
        switches = np.zeros(len(a_codes) + len(b_codes) + 1, bool)
        switches[a_ends + b_ends] = switches[a_ends + np.append(0, b_ends)[:-1]] = True
        from_b = np.logical_xor.accumulate(switches[:-1])
        codes = np.empty(len(from_b), np.int32)
        codes[np.flatnonzero(~from_b)], codes[np.flatnonzero(from_b)] = a_codes, b_codes
        return _decode_with_offsets(
            self._marked_ids, to_list_array(codes, a.firsts + b.firsts)
        )[1]

    @cached_property
    def _marked_ids(self) -> pa.Array:
        ids = range(max(len(self.a.spellings), len(self.b.spellings)))
        return pa.array(
            (f"{id_}{delimiter}" for id_ in ids for delimiter in _MARKS),
            pa.large_binary(),
        )


class LinkedCorpus(NamedTuple):
    """Materialized links: ``blocks`` of documents, and the ``counts`` of linked id pairs.

    ``counts`` has ``a_id``, ``b_id``, ``count``, the pair's ``share`` of that B id's links, and
    ``is_best``, which flags the most frequent pair per B id, including ties.
    """

    blocks: DataFrame
    counts: DataFrame


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return ``doc_id``, ``a_ids``, ``b_ids``, ``groups`` and ``overlaps`` for each document.

    A group holds its exclusive end indices in the A and B tokens, and its length in bytes. An
    overlap holds the zero-based indices of two overlapping tokens and the number of shared bytes.
    """
    return _map_alignments(docs, tokenizers, _to_span_batch, _ALIGNED_SCHEMA)


def link_corpus(docs: DataFrame, tokenizers: TokenizerPair) -> LinkedCorpus:
    """Align all documents once and count how often each pair of token ids is linked.

    Pair counts are pre-aggregated per block and only those partial counts are shuffled, so even a
    pair that makes up a third of all links causes no skew.
    """
    blocks = materialize(
        _map_alignments(docs, tokenizers, _to_block_batch, _BLOCK_SCHEMA), "links"
    )
    pair = F.col("pair")
    count = F.col("count")
    b_window = Window.partitionBy("b_id")
    counts = (
        blocks.select(F.inline("pairs"))
        .groupBy(pair)
        .agg(F.sum(count).alias("count"))
        .select(
            F.shiftright(pair, 32).alias("a_id"),
            (pair % (1 << 32)).alias("b_id"),
            count,
        )
        .withColumn("share", count / F.sum(count).over(b_window))
        .withColumn("is_best", count == F.max(count).over(b_window))
    )
    return LinkedCorpus(blocks, materialize(counts, "link-counts"))


def link_support(corpus: LinkedCorpus) -> DataFrame:
    """Return each document's alignment statistics and the corpus-wide support for its links.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links. ``n_best`` counts
    the links whose pair is the most frequent for its B id, and ``count_sum`` sums the corpus-wide
    pair counts of all the document's links. ``groups_sha256`` is the digest of
    :meth:`TokenizerPair.written_groups`, or empty if the document has no tokens.
    """
    # When two tokens end at the same offset, one is a suffix of the other. The number of pairs
    # collected is therefore bounded by the vocabularies' size in bytes, regardless of corpus size.
    table = corpus.counts.toArrow().sort_by(
        [("a_id", "ascending"), ("b_id", "ascending")]
    )
    sorted_keys = _pair_keys(table["a_id"].to_numpy(), table["b_id"].to_numpy())
    metrics = {
        "n_best": table["is_best"].to_numpy(),
        "count_sum": table["count"].to_numpy(),
    }
    lookup_bc = corpus.blocks.sparkSession.sparkContext.broadcast(
        (sorted_keys, metrics)
    )

    def sum_link_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_keys, metrics = lookup_bc.value
        for batch in batches:
            for documents, pairs, links in zip(*batch.columns):
                doc_batch = pa.RecordBatch.from_struct_array(documents.values)
                pair_indices = np.searchsorted(sorted_keys, pairs.values.to_numpy())[
                    unpack_numbers(links)
                ]
                doc_offsets = lengths_to_offsets(doc_batch["n_links"].to_numpy())
                for name, values in metrics.items():
                    sums = np.diff(
                        lengths_to_offsets(values[pair_indices])[doc_offsets]
                    )
                    doc_batch = doc_batch.append_column(name, pa.array(sums))
                yield doc_batch

    blocks = corpus.blocks.select("documents", "pairs.pair", "links")
    return blocks.mapInArrow(
        sum_link_metrics, f"{_DOCUMENT_FIELDS}, n_best long, count_sum long"
    )


def _map_alignments(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    to_batch: Callable[[TokenizerPair, pa.Array, Alignment], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            for row_slice, alignment in tokenizers_bc.value.align(batch["text"]):
                yield to_batch(
                    tokenizers_bc.value, batch["doc_id"][row_slice], alignment
                )

    return select_id_and_text(docs).mapInArrow(align_batches, schema)


def _to_span_batch(
    _: TokenizerPair, doc_ids: pa.Array, alignment: Alignment
) -> pa.RecordBatch:
    a, b, a_ends, b_ends, overlap_a, overlap_b = alignment

    def group_by_document(doc_offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
        """Build lists of (A index, B index, length) structs with document-relative indices."""
        values = np.array(list(fields.values()), np.int32)
        values[:2] -= np.repeat(
            [a.firsts[:-1], b.firsts[:-1]], np.diff(doc_offsets), axis=1
        )
        return to_list_array(
            pa.StructArray.from_arrays(list(values), list(fields)), doc_offsets
        )

    group_bytes = np.diff(a.offsets[a_ends], prepend=0)
    shared_bytes = alignment.overlap_bytes()
    overlap_offsets = np.searchsorted(overlap_a, a.firsts)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "a_ids": to_list_array(a.ids, a.firsts),
            "b_ids": to_list_array(b.ids, b.firsts),
            "groups": group_by_document(
                alignment.first_groups, a_end=a_ends, b_end=b_ends, bytes=group_bytes
            ),
            "overlaps": group_by_document(
                overlap_offsets, a=overlap_a, b=overlap_b, bytes=shared_bytes
            ),
        }
    )


def _to_block_batch(
    tokenizers: TokenizerPair, doc_ids: pa.Array, alignment: Alignment
) -> pa.RecordBatch:
    """Build one row with document statistics, pair counts and dictionary-encoded links."""
    a, b = alignment.a, alignment.b
    link_a, link_b = alignment.links()
    links = pa.array(_pair_keys(a.ids[link_a], b.ids[link_b])).dictionary_encode()
    pair_indices = links.indices.to_numpy()
    serialized = as_bytes(tokenizers.written_groups(alignment))
    documents = {
        "doc_id": doc_ids,
        "n_a": np.diff(a.firsts),
        "n_b": np.diff(b.firsts),
        "n_groups": np.diff(alignment.first_groups),
        "n_links": np.diff(np.searchsorted(link_a, a.firsts)),
        "groups_sha256": [
            hashlib.sha256(text).hexdigest() if text else "" for text in serialized
        ],
    }
    pairs = {"pair": links.dictionary, "count": np.bincount(pair_indices)}
    columns = [
        _to_singleton_list(documents),
        _to_singleton_list(pairs),
        pa.array([pack_numbers(pair_indices)]),
    ]
    return pa.record_batch(columns, ["documents", "pairs", "links"])


def _to_singleton_list(columns: dict) -> pa.Array:
    rows = pa.record_batch(columns).to_struct_array()
    return to_list_array(rows, np.array([0, len(rows)]))


def _pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _decode_with_offsets(
    vocab: pa.Array, texts: pa.ListArray
) -> tuple[TokenSpans, pa.Array]:
    """Decode lists of token ids, returning the tokens' byte spans and each list's decoded bytes."""
    ids = texts.flatten()
    doc_offsets = lengths_to_offsets(texts.value_lengths().to_numpy())
    token_bytes = vocab.take(ids)
    _, offsets_buffer, data_buffer = token_bytes.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(token_bytes) + 1)
    return TokenSpans(ids.to_numpy(), offsets, doc_offsets), to_binary_array(
        data_buffer or b"", offsets[doc_offsets]
    )


def _mask_tokens(tokens: TokenSpans, texts: np.ndarray) -> TokenSpans:
    """Keep the tokens of texts selected by the boolean mask ``texts``; other texts become empty."""
    if texts.all():
        return tokens
    token_counts = np.diff(tokens.firsts)
    token_mask = np.repeat(texts, token_counts)
    lengths = np.diff(tokens.offsets)[token_mask]
    return TokenSpans(
        tokens.ids[token_mask],
        lengths_to_offsets(lengths),
        lengths_to_offsets(token_counts * texts),
    )
