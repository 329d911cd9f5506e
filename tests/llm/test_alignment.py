"""Test token alignment against tokenizer libraries and reference code. Texts are synthetic."""

import hashlib
import itertools
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_documents,
    sample_table,
    write_tables,
)
from tests.support import data_folder, rows_of
from tidebook.llm import alignment, queries
from tidebook.llm.alignment import TokenizerPair, align_tokens, link_corpus
from tidebook.llm.intervals import TokenSpans, coalesce
from tidebook.llm.pieces import NON_PRINTABLE_BYTES, tokenizer_path

FRAGMENTS = [
    *"ab Z.,;:'>\r\n\t1é東🙂\x00\x01 ́",
    "  ",
    " the",
    "'s",
    "://",
    "</s>",
    "\r\n",
]
EDGE_CASE_TEXTS = [
    "<|endoftext|> and <s> are plain text</s>",
    "the sign ▁ comes back as a space",
    " ",
    "  indented();\r\n\r\n    trailing   ",
    "<0x0A> ﬁne � \U000e01ef",
]


def tokenizer_files() -> list[str]:
    return [
        tokenizer_path(name)
        for name in (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)
    ]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_file, b_file = tokenizer_files()
    a_tokenizer = Tokenizer.from_file(a_file)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_file)


@cache
def local_pair() -> TokenizerPair:
    return TokenizerPair.from_files(*tokenizer_files())


def reference_tokens(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Encode the whole text with each tokenizer and return ``(id, start, end)`` for every token."""
    if not text:
        return [[], []]
    a, b = libraries()
    a_ids = a.encode(" " + text, add_special_tokens=False).ids
    b_ids = b.encode(text)
    a_bytes = [
        a.id_to_token(id_).translate(NON_PRINTABLE_BYTES).encode("latin-1")
        for id_ in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )
        for id_, piece in zip(b_ids, map(b.id_to_piece, b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [[], []]
    bounds = (
        itertools.accumulate(map(len, parts), initial=0) for parts in (a_bytes, b_bytes)
    )
    return [
        [(id_, *span) for id_, span in zip(ids, itertools.pairwise(offsets))]
        for ids, offsets in zip((a_ids, b_ids), bounds)
    ]


def reference_link_support(rows: list[tuple]) -> list[tuple]:
    def group_tokens(tokens: list[tuple], boundaries: set[int]) -> list[list[int]]:
        groups = [[]]
        for id_, _, end in tokens:
            groups[-1].append(id_)
            groups += [[]] * (end in boundaries)
        return groups[:-1]

    aligned = []
    for doc_id, text, *_ in rows:
        a, b = reference_tokens(text)
        boundaries = {end for *_, end in a} & {end for *_, end in b}
        aligned.append(
            (
                doc_id,
                len(a),
                len(b),
                list(zip(group_tokens(a, boundaries), group_tokens(b, boundaries))),
            )
        )
    counts = Counter((a[-1], b[-1]) for *_, groups in aligned for a, b in groups)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    results = []
    for *doc_stats, groups in aligned:
        links = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        totals = sum(count == max_count for count, max_count in links), sum(
            count for count, _ in links
        )
        results.append((*doc_stats, len(groups), len(links), *totals, digest))
    return sort_rows(results)


@given(st.sets(st.integers(1, 19)), st.sets(st.integers(1, 19)))
def test_coalesce_finds_all_groups_and_overlaps(a_boundaries, b_boundaries):
    def make_spans(boundaries: set[int]) -> TokenSpans:
        count = len(boundaries) + 1
        return TokenSpans(
            np.arange(count),
            np.array([0, *sorted(boundaries), 20]),
            np.array([0, count]),
        )

    result = coalesce(a := make_spans(a_boundaries), b := make_spans(b_boundaries))
    shared_boundaries = [*sorted(a_boundaries & b_boundaries), 20]
    assert (
        list(a.offsets[result.a_ends])
        == list(b.offsets[result.b_ends])
        == shared_boundaries
    )
    assert list(a.offsets[result.links()[0] + 1]) == shared_boundaries
    overlaps = [
        (i, j, overlap_bytes)
        for i, (a_start, a_end) in enumerate(itertools.pairwise(a.offsets))
        for j, (b_start, b_end) in enumerate(itertools.pairwise(b.offsets))
        if (overlap_bytes := min(a_end, b_end) - max(a_start, b_start)) > 0
    ]
    assert (
        list(zip(result.overlap_a, result.overlap_b, result.overlap_bytes()))
        == overlaps
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=1).map("".join), min_size=1)
)
def test_piecewise_encoding_matches_library_token_ids(texts):
    (a, b), prefixed_texts = libraries(), pa.array([" " + text for text in texts])
    expected = [a.encode(" " + text, add_special_tokens=False).ids for text in texts]
    assert local_pair().a.encode(prefixed_texts).to_pylist() == expected
    assert local_pair().b.encode(prefixed_texts).to_pylist() == [
        b.encode(text) for text in texts
    ]


def test_groups_do_not_cross_text_or_sweep_boundaries(monkeypatch):
    texts = pa.array(["", *EDGE_CASE_TEXTS, "", "", *EDGE_CASE_TEXTS, ""])

    def serialize_groups() -> list[bytes]:
        chunks = (
            local_pair().written_groups(result)
            for _, result in local_pair().align(texts)
        )
        return pa.concat_arrays(list(chunks)).to_pylist()

    baseline = serialize_groups()
    monkeypatch.setattr(alignment, "SWEEP_BYTES", 1)
    assert serialize_groups() == baseline and baseline[:7] == baseline[7:]


def test_sample_documents_match_reference(spark):
    expected = reference_link_support(sample_table("documents", "doc_id", "text"))
    assert rows_of(queries.token_alignment(spark, data_folder("sf0.001"))) == expected


def test_edge_case_rows_match_reference(spark, tmp_path, as_if_large):
    rows = [*edge_case_documents(), *enumerate(EDGE_CASE_TEXTS)]
    result = rows_of(
        queries.token_alignment(spark, write_tables(tmp_path, documents=rows))
    )
    assert result == reference_link_support(rows)
    assert {row[0] for row in result if row[1:] == (0, 0, 0, 0, 0, 0, "")} == {
        1,
        900,
        901,
        None,
    }


def test_spans_are_relative_to_document_start(spark):
    texts = [None, *EDGE_CASE_TEXTS, "", "Ärger, 東京 🙂"]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    aligned_df = align_tokens(
        docs, TokenizerPair.from_files(*tokenizer_files())
    ).orderBy("doc_id")
    for text, row in zip(texts, aligned_df.collect(), strict=True):
        a, b = reference_tokens(text)
        assert [row.a_ids, row.b_ids] == [
            [id_ for id_, _, _ in tokens] for tokens in (a, b)
        ]
        pairs = list(itertools.product(enumerate(a), enumerate(b)))
        overlaps = [
            (i, j, min(x[2], y[2]) - max(x[1], y[1])) for (i, x), (j, y) in pairs
        ]
        assert row.overlaps == [overlap for overlap in overlaps if overlap[2] > 0]
        ends = itertools.accumulate(group.bytes for group in row.groups)
        groups = [
            (group.a_end, group.b_end, end) for group, end in zip(row.groups, ends)
        ]
        assert groups == [
            (i + 1, j + 1, x[2]) for (i, x), (j, y) in pairs if x[2] == y[2]
        ]


def test_pairs_with_tied_counts_are_all_marked_best(spark):
    docs = documents(spark, [(1, "17"), (2, "27"), (3, "18"), (3, "18"), (4, "28")])
    counts = link_corpus(
        docs, TokenizerPair.from_files(*tokenizer_files())
    ).counts.collect()
    actual = {
        libraries()[0].decode([row.a_id]): (row.share, row.is_best) for row in counts
    }
    assert actual == {
        " 17": (0.5, True),
        " 27": (0.5, True),
        " 18": (pytest.approx(2 / 3), True),
        " 28": (pytest.approx(1 / 3), False),
    }
