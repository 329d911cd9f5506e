"""Test reverse BM25 search against brute-force scoring of all pairs on synthetic texts."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    with_conflicting_columns,
    documents,
    create_table_df,
    sort_rows,
    edge_case_documents,
    split_alphanumeric,
    random_words,
    sample_table,
)
from tests.support import create_df_from_columns, data_folder, rows_of
from tidebook.guards import InputError
from tidebook.llm import queries
from tidebook.llm.lexical_search import (
    Bm25,
    CorpusStatistics,
    TopKHeaps,
    search_documents,
)


def reference_search(
    docs: list[tuple], items: list[tuple], k=10, k1=8, b=75
) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(split_alphanumeric(text)))
        for doc_id, text, *_ in docs
        if split_alphanumeric(text)
    ]
    total_tokens = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(t for _, tf in doc_term_freqs for t in tf)

    def bm25_score(tf: Counter, terms: list[bytes]) -> int:
        length_norm = 100 - b + b * tf.total() * len(doc_term_freqs) // total_tokens
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in terms
            if term in tf
        )

    results = []
    for item_id, text in set(items):
        scored = [
            (-bm25_score(tf, split_alphanumeric(text)), doc_id)
            for doc_id, tf in doc_term_freqs
            if doc_id is not None
        ]
        top_k = sorted(entry for entry in scored if entry[0])[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
        ]
    return sort_rows(results)


def test_benchmark_search_matches_brute_force_on_sample_data(spark):
    docs = sample_table("documents", "doc_id", "text")
    expected = reference_search(docs, sample_table("benchmark", "item_id", "text"))
    assert (
        expected
        and rows_of(queries.benchmark_search(spark, data_folder("sf0.001"))) == expected
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 20_000])
def test_search_matches_brute_force_on_edge_cases_and_ties(
    spark, as_if_large, block_bytes
):
    docs = [
        (doc_id, " ".join(random_words(doc_id, 5 + doc_id, 40))) for doc_id in range(60)
    ]
    docs += [
        (doc_id, "w1 w2 the same words") for doc_id in range(130, 100, -1)
    ] + edge_case_documents()
    items = [
        (item_id, " ".join(random_words(-item_id, 6, 40))) for item_id in range(1, 5)
    ]
    items += [
        (5, "Same, SAME; same_words"),
        (5, "said twice"),
        (6, None),
        (7, ""),
        (8, "unheard"),
    ]
    items += [
        (None, "ÄRGER Ärger quite"),
        items[0],
        (9, " ".join(random_words(9, 3_500))),
    ]
    benchmark = with_conflicting_columns(create_table_df(spark, "benchmark", items))
    corpus = documents(spark, docs).repartition(3)
    result_df = search_documents(corpus, benchmark, block_bytes=block_bytes)
    assert rows_of(result_df) == reference_search(docs, items)


def test_search_supports_custom_settings_and_string_ids(spark):
    docs = [
        (doc_id, " ".join(random_words(doc_id, 3 * doc_id, 30))) for doc_id in range(20)
    ]
    items = create_df_from_columns(spark, item_id=["first"], text=["w1 w2 w2"])
    result_df = search_documents(
        documents(spark, docs), items, 3, Bm25(k1_tenths=12, b_percent=100)
    )
    assert rows_of(result_df) == reference_search(
        docs, [("first", "w1 w2 w2")], 3, 12, 100
    )
    with pytest.raises(InputError, match="at least one"):
        search_documents(documents(spark, docs), items, 0)


@pytest.mark.parametrize(
    ("docs", "items"), [([(1, "word")], []), ([(1, "?!")], [(1, "word")])]
)
def test_search_returns_no_rows_when_either_input_has_no_terms(spark, docs, items):
    assert (
        rows_of(
            search_documents(
                documents(spark, docs), create_table_df(spark, "benchmark", items)
            )
        )
        == []
    )


@given(
    st.lists(st.tuples(st.integers(-5, 20), st.integers(0, 3)), min_size=1),
    st.integers(1, 4),
)
def test_heap_keeps_top_k_regardless_of_insertion_order(candidates, batch_size):
    heaps = TopKHeaps(items=1, k=3)
    for start in range(0, len(candidates), batch_size):
        batch = np.array(candidates[start : start + batch_size])
        heaps.offer(batch[:, 0], batch[:, 1:])
    top_k = sorted((-score, doc_id) for _, doc_id, score in heaps.entries().T)
    assert (
        top_k == sorted((-score, doc_id) for doc_id, score in candidates if score)[:3]
    )


def test_length_norms_do_not_overflow_in_a_huge_corpus():
    corpus_stats = CorpusStatistics(10**11, 10**14, np.empty(0))
    assert list(Bm25().length_norms(np.array([1_000, 10**8]), corpus_stats)) == [
        100,
        7_500_025,
    ]
