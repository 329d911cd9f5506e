"""Test BPE and the token store against the tokenizers library. Edge-case texts are synthetic."""

import hashlib
import itertools
import json
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_documents,
    random_words,
    sample_table,
)
from tests.support import create_df_from_columns, data_folder, physical_plan, rows_of
from tidebook.guards import InputError
from tidebook.llm import bpe, queries
from tidebook.llm.pieces import PieceEncoder, read_tokenizer, tokenizer_path
from tidebook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tidebook.llm.token_store import OrcLayout, read_token_store, write_token_store

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　.,!?'<|>-07aAsßàéİΣ東🙂́\x00",
    *[
        "'ll",
        "'S",
        "the",
        "ing",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "  ",
        "aaaa",
    ],
]
PARTS = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(PARTS, max_size=30).map("".join)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def codec(name: str) -> bpe.BpeCodec:
    return bpe.BpeCodec(tokenizer_path(name))


def expected_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def expected_text(name: str, ids: list[int]) -> str:
    return library(name).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_and_decode_match_library_for_arbitrary_text(name, texts):
    ids = codec(name).encode(pa.array(texts))
    expected = [expected_ids(name, text) for text in texts]
    assert ids.to_pylist() == expected
    assert codec(name).decode(ids).to_pylist() == [
        expected_text(name, row) for row in expected
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_splitting_preserves_token_ids_at_character_and_fragment_boundaries(name):
    texts = [f"{char}. a{char}\n\n{char}  b" for char in map(chr, range(0x3100))]
    texts += map("".join, itertools.product(FRAGMENTS, repeat=3))
    actual = codec(name).encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, actual) if ids != expected_ids(name, text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoding_matches_iterative_bpe_merging(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            tokens.append("".join(pair))
            merges.append(pair)
    encoder = bpe.WordEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, ""
    )
    for word in map("".join, itertools.product("ab", repeat=8)):
        symbols = list(word)
        while candidate_merges := [
            (merges.index(symbols[pos : pos + 2]), pos)
            for pos in range(len(symbols))
            if symbols[pos : pos + 2] in merges
        ]:
            _, pos = min(candidate_merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        assert [tokens[token_id] for token_id in encoder.encode(word)] == symbols


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr("tidebook.llm.pieces.CACHED_PIECES", 40)
    for seed in range(6):
        text = " ".join(random_words(seed, 12 * seed, 90))
        actual = codec(WORD_TOKENIZER).encode(pa.array([text]))
        assert actual.to_pylist() == [expected_ids(WORD_TOKENIZER, text)]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_piece_encoder_matches_library_with_added_special_token(name, monkeypatch):
    monkeypatch.setattr("tidebook.llm.pieces._MAX_CHUNKS", 2)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.add_special_tokens(["ingthe"])
    encode = PieceEncoder(
        json.loads(tokenizer.to_str()),
        lambda word: [token.id for token in tokenizer.model.tokenize(word)],
    )
    fragment_pairs = list(map("".join, itertools.product(FRAGMENTS, repeat=2)))
    char_texts = [f"{char} A{char}{char}" for char in map(chr, range(0x400))]
    for texts in (
        [""],
        ["singthem Singthe", "x" * 99],
        fragment_pairs,
        char_texts,
        ["", ""],
        fragment_pairs,
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts)).to_pylist() == expected


def test_rejects_tokenizer_that_merges_across_word_boundaries(tmp_path):
    config = json.loads(read_tokenizer(tokenizer_path(BYTE_TOKENIZER)))
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole.json").write_text(json.dumps(config))
    with pytest.raises(InputError, match="word ends"):
        bpe.BpeCodec(str(tmp_path / "whole.json"))


def test_encode_and_decode_handle_edge_case_rows_and_invalid_ids(spark):
    path = tokenizer_path(WORD_TOKENIZER)
    decoded = bpe.decode(
        bpe.encode(documents(spark, edge_case_documents()), path), path
    )
    encoded = [
        (row[0], expected_ids(WORD_TOKENIZER, row[1])) for row in edge_case_documents()
    ]
    assert rows_of(decoded) == sort_rows(
        (doc_id, len(ids), ids, expected_text(WORD_TOKENIZER, ids))
        for doc_id, ids in encoded
    )
    edge_case_ids_df = create_df_from_columns(
        spark, ids=[None, [], [513, None, -1, 99_999, 320]]
    )
    assert rows_of(bpe.decode(edge_case_ids_df, path), "decoded") == [
        ("",),
        ("",),
        ("th a</w>",),
    ]


def test_round_trip_digests_match_library_on_sample_data(spark):
    expected = []
    for doc_id, text in sorted(sample_table("documents", "doc_id", "text")):
        ids = expected_ids(WORD_TOKENIZER, text)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            expected_text(WORD_TOKENIZER, ids).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert rows_of(queries.bpe_round_trip(spark, data_folder("sf0.001"))) == expected


def test_offsets_and_checksums_are_correct_across_multiple_files(spark, as_if_large):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_table("documents", "doc_id", "text")):
        ids = np.array([*expected_ids(BYTE_TOKENIZER, text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert rows_of(queries.token_files(spark, data_folder("sf0.001"))) == expected


def test_edge_case_rows_are_stored_in_order_with_contiguous_offsets(
    spark, tmp_path, as_if_large
):
    docs = documents(spark, edge_case_documents())
    write_token_store(docs, str(tmp_path), tokenizer_path(BYTE_TOKENIZER), end_id=9)
    rows = rows_of(read_token_store(spark, str(tmp_path)), "start", "doc_id", "ids")
    offsets, doc_ids, ids = zip(*rows)
    assert offsets == (0, *itertools.accumulate(map(len, ids[:-1])))
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        (row[0], [*expected_ids(BYTE_TOKENIZER, row[1]), 9])
        for row in edge_case_documents()
    )


def test_orc_stripes_indexes_and_bloom_filters_enable_data_skipping(spark, tmp_path):
    rows = [(2 * i, " ".join(random_words(i, 8))) for i in range(6_000)]
    layout = OrcLayout(stripe_bytes=64 << 10, bloom_false_positives=0.0001)
    docs = documents(spark, rows)
    write_token_store(docs, str(tmp_path), tokenizer_path(BYTE_TOKENIZER), 2, layout)
    files = [orc.ORCFile(file) for file in Path(tmp_path, "documents").glob("*.orc")]
    assert sum(file.nstripes for file in files) > len(files)

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = spark.read.orc(str(tmp_path / "documents")).where(
            f"doc_id = {doc_id}"
        )
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # The missing odd-numbered ID is within a row group's min/max range, so only the Bloom filter
    # can exclude it.
    assert (
        0 < count_scanned_rows(4_444) <= layout.rows_per_index_entry
        and count_scanned_rows(4_445) == 0
    )
    lookup = read_token_store(spark, str(tmp_path)).where("doc_id = 4444")
    assert "EqualTo(doc_id,4444)" in physical_plan(lookup)
